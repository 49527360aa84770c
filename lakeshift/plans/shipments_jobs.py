"""Shipment jobs: one entry point per report, each taking (spark, source_dir).

``source_dir`` holds ``despatch_lines``, ``shipments`` and
``customer_orders``. ``as_of`` fixes the clock the shift windows hang on.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeshift.plans import shipments as s
from lakeshift.sinks.writers import load_table_in_batches, stack_extracts
from lakeshift.storage import Layers, raw_table

DESPATCH_SCHEMA = (
    "id STRING, item_id STRING, sku STRING, order_no STRING, physical_stock_id STRING, routing_barcode STRING, "
    "qty BIGINT, shipment_id STRING"
)
SHIPMENTS_SCHEMA = (
    "shipment_id STRING, closed_at TIMESTAMP_NTZ, shipment_name STRING, tour_name STRING, shipment_type STRING, "
    "truck_lp STRING, tms_slot_ref STRING, pick_sgl BIGINT, xd_sgl BIGINT, rtn_sgl BIGINT, dummy INT, empty INT, "
    "ship_to_code STRING, ship_to_multi STRING"
)
ORDERS_SCHEMA = "order_no STRING, create_time TIMESTAMP_NTZ, ship_to_site_code STRING, tdept STRING"


def read_despatch(spark, source_dir):
    return raw_table(spark, source_dir, "despatch_lines", DESPATCH_SCHEMA)


def read_shipments(spark, source_dir):
    return raw_table(spark, source_dir, "shipments", SHIPMENTS_SCHEMA)


def read_orders(spark, source_dir):
    return raw_table(spark, source_dir, "customer_orders", ORDERS_SCHEMA)


def shipment_order(spark: SparkSession, source_dir: str, as_of: datetime = s.DEFAULT_AS_OF) -> DataFrame:
    """The shift's shipment-order view, stored as the table the allocation reports read."""
    layers = Layers.fresh(spark, "shipment-order")
    path = layers.path("warehouse", "shipment_order")
    s.shipment_order(read_despatch(spark, source_dir), read_shipments(spark, source_dir), read_orders(spark, source_dir), as_of).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path).select(*s.SHIPMENT_ORDER_COLUMNS)


def load_unit_allocation(spark: SparkSession, source_dir: str, as_of: datetime = s.DEFAULT_AS_OF) -> DataFrame:
    return s.load_unit_allocation(shipment_order(spark, source_dir, as_of))


def multi_site_shipments(spark: SparkSession, source_dir: str, as_of: datetime = s.DEFAULT_AS_OF) -> DataFrame:
    return s.multi_site_shipments(shipment_order(spark, source_dir, as_of))


def pick_crossdock_split(spark: SparkSession, source_dir: str, as_of: datetime = s.DEFAULT_AS_OF) -> DataFrame:
    so = shipment_order(spark, source_dir, as_of)
    return s.pick_crossdock_split(so, s.multi_site_shipments(so))


def shipment_sku_repeats(spark: SparkSession, source_dir: str, as_of: datetime = s.DEFAULT_AS_OF) -> DataFrame:
    return s.sku_repeats(shipment_order(spark, source_dir, as_of))


def despatch_shift_count(spark: SparkSession, source_dir: str, as_of: datetime = s.DEFAULT_AS_OF) -> DataFrame:
    return s.despatch_shift_count(read_despatch(spark, source_dir), read_shipments(spark, source_dir), as_of)


def shipment_flags_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dummy and empty flags, with every despatched shipment id as the picking list."""
    picking = read_despatch(spark, source_dir).select("shipment_id")
    return s.flag_shipments(read_shipments(spark, source_dir), picking).select(
        "shipment_id", "closed_at", "shipment_name", "pick_sgl", "dummy", "empty"
    )


def sbs_truck_shipments(spark: SparkSession, source_dir: str, as_of: datetime = s.DEFAULT_AS_OF) -> DataFrame:
    return s.sbs_trucks(read_shipments(spark, source_dir), as_of)


def load_unit_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return s.load_unit_classes(read_despatch(spark, source_dir))


def slot_ref_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return s.slot_refs(read_shipments(spark, source_dir))


def despatch_table_load(spark: SparkSession, source_dir: str, batch_size: int = 8_085_579) -> DataFrame:
    """Stack the despatch extracts and recreate the despatch table from them in batches."""
    layers = Layers.fresh(spark, "despatch-load")
    stacked = stack_extracts([read_despatch(spark, source_dir)])
    return load_table_in_batches(spark, stacked, layers.path("warehouse", "tbl_stock_despatch"), batch_size).select(
        "id", "item_id", "sku", "order_no", "physical_stock_id", "routing_barcode", "qty", "shipment_id"
    )


def order_despatch_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer order with what has been despatched for it."""
    return s.order_status(read_orders(spark, source_dir), read_despatch(spark, source_dir), read_shipments(spark, source_dir))


def shipment_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hand-kept shipment counts against the lines that were really despatched."""
    return s.count_gaps(read_shipments(spark, source_dir), read_despatch(spark, source_dir))
