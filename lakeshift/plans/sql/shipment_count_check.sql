-- Hand-kept shipment counts beside the lines that were despatched.
WITH h AS (
  SELECT shipment_id, coalesce(sum(pick_sgl), 0) AS pick, coalesce(sum(xd_sgl), 0) AS xd
  FROM shipments WHERE shipment_id IS NOT NULL GROUP BY shipment_id
), lines AS (
  SELECT DISTINCT * FROM despatch_lines WHERE shipment_id IS NOT NULL
), l AS (
  SELECT shipment_id,
         coalesce(sum(qty) FILTER (WHERE NOT crossed), 0) AS pick, coalesce(sum(qty) FILTER (WHERE crossed), 0) AS xd
  FROM (SELECT shipment_id, qty, length(routing_barcode) IS NOT DISTINCT FROM 32 AS crossed FROM lines) GROUP BY shipment_id
)
SELECT coalesce(h.shipment_id, l.shipment_id) AS shipment_id, h.shipment_id IS NOT NULL AS has_header, l.shipment_id IS NOT NULL AS has_lines,
       coalesce(h.pick, 0) AS pick_header, coalesce(l.pick, 0) AS pick_lines, coalesce(h.pick, 0) - coalesce(l.pick, 0) AS pick_gap,
       coalesce(h.xd, 0) AS xd_header, coalesce(l.xd, 0) AS xd_lines, coalesce(h.xd, 0) - coalesce(l.xd, 0) AS xd_gap
FROM h FULL JOIN l ON h.shipment_id = l.shipment_id
