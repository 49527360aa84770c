WITH docs AS (SELECT DISTINCT CAST(doc AS JSON) AS doc, doc AS txt FROM purchases),
bought AS (
  SELECT txt, doc ->> 'visitorId' AS v, unnest(CAST(doc -> 'topProductPurchases' AS JSON[])) AS item FROM docs
), b AS (
  SELECT CASE WHEN regexp_full_match(v, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(v) AS INTEGER) END AS person,
         CASE WHEN regexp_full_match(item ->> 'productId', '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(item ->> 'productId') AS INTEGER) END AS product_id,
         CASE WHEN regexp_full_match(item ->> 'itemsPurchasedLast12Months', '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(trim(item ->> 'itemsPurchasedLast12Months') AS INTEGER) END AS items
  FROM bought
), carts AS (SELECT DISTINCT * FROM preferences),
f AS (SELECT userId AS person, unnest(preferredProducts) AS product_id FROM carts),
r AS (SELECT r.productId AS product_id, r.reviewDate AS d FROM (SELECT unnest(productReviews) AS r FROM carts)),
ids AS (SELECT product_id FROM b UNION SELECT product_id FROM f UNION SELECT product_id FROM r),
bs AS (SELECT product_id, count(DISTINCT person) AS buyers, coalesce(sum(items), 0) AS items FROM b GROUP BY ALL),
fs AS (SELECT product_id, count(DISTINCT person) AS fans FROM f GROUP BY ALL),
both_ AS (
  SELECT product_id, count(*) AS n FROM (SELECT product_id, person FROM b INTERSECT SELECT product_id, person FROM f)
  WHERE person IS NOT NULL GROUP BY ALL
), rs AS (
  SELECT product_id, count(*) AS reviews,
         max(CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END) AS last_review
  FROM r GROUP BY ALL
)
SELECT product_id, coalesce(buyers, 0) AS buyers, coalesce(items, 0) AS items, coalesce(fans, 0) AS fans,
       coalesce(n, 0) AS buying_fans, coalesce(reviews, 0) AS reviews, last_review
FROM ids LEFT JOIN bs USING (product_id) LEFT JOIN fs USING (product_id) LEFT JOIN both_ USING (product_id) LEFT JOIN rs USING (product_id)
WHERE product_id IS NOT NULL
