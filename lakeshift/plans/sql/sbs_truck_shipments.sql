-- Shipments of the week ending 2026-12-15 06:00 with an SBS truck plate.
SELECT shipment_id, closed_at, truck_lp, tms_slot_ref, shipment_type FROM shipments
WHERE closed_at BETWEEN TIMESTAMP '2026-12-08 06:00:00' AND TIMESTAMP '2026-12-15 06:00:00' AND truck_lp LIKE 'SBS%'
