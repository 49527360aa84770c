-- One row per element of each purchase document's product array, typed leniently.
WITH p AS (
  SELECT file_name, json_extract_string(doc, '$.visitorId') AS v,
         CASE WHEN json_type(json_extract(doc, '$.topProductPurchases')) = 'ARRAY'
              THEN json_extract(doc, '$.topProductPurchases[*]') END AS l
  FROM purchases
), e AS (SELECT file_name, v, unnest(l) AS item, generate_subscripts(l, 1) AS i FROM p)
SELECT file_name,
       TRY_CAST(NULLIF(regexp_extract(v, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS visitor_id,
       CAST(i - 1 AS INTEGER) AS position,
       TRY_CAST(NULLIF(regexp_extract(json_extract_string(item, '$.productId'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS product_id,
       TRY_CAST(NULLIF(regexp_extract(json_extract_string(item, '$.itemsPurchasedLast12Months'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS items
FROM e
