-- Warehouse profile rows: merged user and product with source flags.
WITH lake AS (
WITH p AS (
  SELECT json_extract_string(doc, '$.visitorId') AS v,
         CASE WHEN json_type(json_extract(doc, '$.topProductPurchases')) = 'ARRAY'
                   AND json_array_length(json_extract(doc, '$.topProductPurchases')) > 0
              THEN json_extract(doc, '$.topProductPurchases[*]') ELSE [NULL::JSON] END AS l
  FROM purchases
), pu AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(v, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS visitorId,
         TRY_CAST(NULLIF(regexp_extract(json_extract_string(item, '$.productId'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS productId,
         TRY_CAST(NULLIF(regexp_extract(json_extract_string(item, '$.itemsPurchasedLast12Months'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS items
  FROM (SELECT v, unnest(l) AS item FROM p)
), pr AS (
  SELECT userId, unnest(CASE WHEN len(preferredProducts) > 0 THEN preferredProducts ELSE [NULL::INTEGER] END) AS preferredProductId
  FROM preferences
)
SELECT pu.visitorId, coalesce(pu.productId, pr.preferredProductId) AS productId, pu.items AS itemsPurchasedLast12Months,
       pr.preferredProductId, coalesce(pr.userId, pu.visitorId) AS userId,
       pu.productId IS NOT NULL AS isTopProduct, pr.preferredProductId IS NOT NULL AS isPreferredProduct
FROM pu FULL OUTER JOIN pr ON pu.visitorId = pr.userId
WHERE coalesce(pu.productId, pr.preferredProductId) IS NOT NULL

)
SELECT userId AS UserId, productId AS ProductId, itemsPurchasedLast12Months AS ItemsPurchasedLast12Months,
       isTopProduct AS IsTopProduct, isPreferredProduct AS IsPreferredProduct
FROM lake
