WITH o AS (SELECT order_no, min(create_time) AS created_at FROM customer_orders GROUP BY ALL),
s AS (SELECT shipment_id, max(closed_at) AS closed_at FROM shipments GROUP BY ALL),
l AS (SELECT d.*, s.closed_at FROM (SELECT DISTINCT * FROM despatch_lines) d LEFT JOIN s USING (shipment_id))
SELECT o.order_no, created_at, count(l.id) AS line_count, coalesce(sum(qty), 0) AS qty,
       count(DISTINCT shipment_id) AS shipment_count, count(l.id) - count(closed_at) AS open_lines,
       max(closed_at) AS last_closed_at, epoch(max(closed_at) - created_at) / 3600 AS lead_hours
FROM o LEFT JOIN l USING (order_no) GROUP BY order_no, created_at
