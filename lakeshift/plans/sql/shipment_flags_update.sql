-- Dummy and empty flags after the four ordered updates (NOT IN with SQL null rules).
SELECT shipment_id, closed_at, shipment_name, pick_sgl,
       CAST(coalesce(CASE WHEN shipment_name LIKE 'DUM%' THEN 1 ELSE dummy END, 0) AS INTEGER) AS dummy,
       CAST(coalesce(CASE WHEN shipment_id NOT IN (SELECT shipment_id FROM despatch_lines) THEN 1 ELSE empty END, 0) AS INTEGER) AS empty
FROM shipments
