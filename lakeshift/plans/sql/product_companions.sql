-- The five products that most buyers of each product also buy.
WITH items AS (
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
), bought AS (SELECT DISTINCT visitor_id, product_id FROM items WHERE visitor_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared
  FROM bought a JOIN bought b ON a.visitor_id = b.visitor_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT p.product_id, row_number() OVER (PARTITION BY p.product_id ORDER BY shared DESC, c.buyers, companion_id) AS place,
       companion_id, shared, o.buyers, shared / o.buyers AS share
FROM pairs p JOIN buyers o ON p.product_id = o.product_id JOIN buyers c ON companion_id = c.product_id
QUALIFY place <= 5
