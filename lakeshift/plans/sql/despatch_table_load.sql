-- The despatch table after a full reload: every extract row, repeats included.
SELECT id, item_id, sku, order_no, physical_stock_id, routing_barcode, qty, shipment_id FROM despatch_lines
