-- Despatch lines joined to every header row closed in the shift ending 2026-12-14 06:00.
SELECT count(*) AS line_count FROM despatch_lines d JOIN shipments s ON d.shipment_id = s.shipment_id
WHERE s.shipment_type <> 'E_DIS' AND s.closed_at BETWEEN TIMESTAMP '2026-12-13 06:00:00' AND TIMESTAMP '2026-12-14 06:00:00'
