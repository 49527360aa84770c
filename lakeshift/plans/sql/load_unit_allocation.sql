-- Equal shares of each (order, barcode) load unit summed per shipment, order, department and type.
WITH so AS (
WITH sm AS (
  SELECT shipment_id, closed_at, shipment_name, tour_name, shipment_type, truck_lp, tms_slot_ref, dummy, empty,
         ship_to_code, ship_to_multi, sum(pick_sgl) AS pick_sum, sum(xd_sgl) AS xd_sum, sum(rtn_sgl) AS rtn_sum
  FROM shipments
  WHERE closed_at BETWEEN TIMESTAMP '2026-12-13 06:00:00' AND TIMESTAMP '2026-12-14 06:00:00'
    AND shipment_type <> 'ECOM_DISPATCH'
  GROUP BY ALL
), co AS (
  SELECT * FROM customer_orders
  WHERE create_time BETWEEN TIMESTAMP '2026-11-15 06:00:00' AND TIMESTAMP '2026-12-14 06:00:00'
)
SELECT d.shipment_id AS SHIPMENT_ID_SD, d.sku AS SKU_SD, d.order_no AS ORDER_NO_SD,
       d.routing_barcode AS ROUTING_BARCODE_SD, CAST(sum(d.qty) AS BIGINT) AS QTY_SD,
       sm.closed_at AS CLOSED_AT_SM, sm.shipment_id AS SHIPMENT_ID_SM, sm.shipment_name AS SHIPMENT_NAME_SM,
       sm.tour_name AS TOUR_NAME_SM, sm.shipment_type AS SHIPMENT_TYPE_SM, sm.truck_lp AS TRUCK_LP_SM,
       sm.tms_slot_ref AS TMS_SLOT_REF,
       CASE WHEN sm.tms_slot_ref IS NULL AND length(sm.truck_lp) = 14 THEN 'SBS-' || right(trim(sm.truck_lp), 7)
            ELSE sm.tms_slot_ref END AS TMS_SLOT_REF_SM,
       CAST(sum(sm.pick_sum) AS BIGINT) AS PICK_SGL_SM, CAST(sum(sm.xd_sum) AS BIGINT) AS XD_SGL_SM,
       sm.dummy AS DUMMY_SM, sm.empty AS EMPTY_SM, sm.ship_to_code AS SHIP_TO_CODE_SM,
       CAST(sum(sm.rtn_sum) AS BIGINT) AS RTN_SGL_SM, sm.ship_to_multi AS SHIP_TO_MULTI_SM,
       co.ship_to_site_code AS SHIP_TO_SITE_CODE_CO, co.tdept AS TDEPT_CO, co.order_no AS ORDER_NO_CO,
       CASE WHEN length(d.routing_barcode) = 32 THEN 'X'
            WHEN d.routing_barcode LIKE '81%' AND length(d.routing_barcode) = 10 THEN 'C'
            WHEN d.routing_barcode LIKE '45%' THEN 'T'
            WHEN d.routing_barcode LIKE '5%' AND length(d.routing_barcode) = 10 THEN 'P'
            ELSE 'O' END AS LOAD_UNIT_TYPE
FROM despatch_lines d
JOIN sm ON d.shipment_id = sm.shipment_id
LEFT JOIN co ON d.order_no = co.order_no
GROUP BY d.shipment_id, d.sku, d.order_no, d.routing_barcode, sm.closed_at, sm.shipment_id, sm.shipment_name,
         sm.tour_name, sm.shipment_type, sm.truck_lp, sm.tms_slot_ref, sm.dummy, sm.empty, sm.ship_to_code,
         sm.ship_to_multi, co.ship_to_site_code, co.tdept, co.order_no
), n AS (
  SELECT ORDER_NO_SD AS o, ROUTING_BARCODE_SD AS b, count(*) AS n FROM so
  WHERE ORDER_NO_SD IS NOT NULL AND ROUTING_BARCODE_SD IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(CLOSED_AT_SM - INTERVAL 6 HOUR AS DATE) AS business_day, SHIPMENT_ID_SD, ORDER_NO_SD, TDEPT_CO,
       LOAD_UNIT_TYPE, CAST(sum(QTY_SD) AS BIGINT) AS singles,
       CAST(round(sum(1.0 / n.n), 4) AS DECIMAL(20,4)) AS load_unit_count
FROM so LEFT JOIN n ON so.ORDER_NO_SD = n.o AND so.ROUTING_BARCODE_SD = n.b
GROUP BY CLOSED_AT_SM, SHIPMENT_ID_SD, ORDER_NO_SD, TDEPT_CO, LOAD_UNIT_TYPE
