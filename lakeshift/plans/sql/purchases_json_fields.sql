-- Typed top-level fields of each purchase document.
WITH p AS (
  SELECT file_name, doc, json_extract(doc, '$.topProductPurchases') AS a FROM purchases
)
SELECT file_name, json_extract_string(doc, '$.visitorId') AS visitor_id_text,
       TRY_CAST(NULLIF(regexp_extract(json_extract_string(doc, '$.topProductPurchases[0].productId'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS first_product_id,
       CASE WHEN json_type(a) = 'ARRAY' THEN CAST(json_array_length(a) AS INTEGER) END AS item_count,
       json_extract_string(doc, '$.segment') AS segment,
       json_extract_string(doc, '$.lastSeen') AS last_seen
FROM p
