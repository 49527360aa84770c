-- Slot references filled from 14-character truck plates.
SELECT shipment_id, truck_lp, tms_slot_ref,
       CASE WHEN tms_slot_ref IS NULL AND length(truck_lp) = 14 THEN 'SBS-' || right(trim(truck_lp), 7)
            ELSE tms_slot_ref END AS tms_slot_ref_sm
FROM shipments
