-- Load-unit class of each despatch line's routing barcode.
SELECT id, routing_barcode,
       CASE WHEN length(routing_barcode) = 32 THEN 'X'
            WHEN routing_barcode LIKE '81%' AND length(routing_barcode) = 10 THEN 'C'
            WHEN routing_barcode LIKE '45%' THEN 'T'
            WHEN routing_barcode LIKE '5%' AND length(routing_barcode) = 10 THEN 'P'
            ELSE 'O' END AS load_unit_type
FROM despatch_lines
