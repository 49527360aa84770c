"""Warehouse shipments: shift-based despatch views and load-unit reports.

A shift runs from 06:00 to 06:00; windows include both ends, so a shipment
closed at exactly 06:00:00 belongs to two adjacent shifts. The central
``shipment_order`` view joins despatch lines to one shift's shipment headers
and to recent customer orders; the allocation reports are built on it.

Scale notes
* Despatch lines (the largest table) are pre-aggregated to one row per
  (shipment, sku, order, barcode) before any join, keeping the line count,
  so the joins see the aggregated grain and the header sums can still be
  added once per despatched line (count x sum).
* Per-key lookups (load-unit sizes, pick and cross-dock totals) are
  aggregates joined back on their key, not window counts, so a hot key is
  reduced map-side and adaptive execution can split a skewed join.
* Time windows are literals computed from ``as_of``; they fold into
  pushed-down scan filters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.columns import business_day, classify_load_unit, day_offset, derive_slot_ref, ntz
from lakeshift.operators.changes import merge_update_only, not_in, update_where

DEFAULT_AS_OF = datetime(2026, 12, 15, 9, 30, 0)
# Shipment types left out of the shift views.
ECOM_TYPE = "ECOM_DISPATCH"
RECONCILE_EXCLUDED_TYPE = "E_DIS"

HEADER_COLUMNS = [
    "shipment_id", "closed_at", "shipment_name", "tour_name", "shipment_type", "truck_lp", "tms_slot_ref",
    "dummy", "empty", "ship_to_code", "ship_to_multi",
]
SHIPMENT_ORDER_COLUMNS = [
    "SHIPMENT_ID_SD", "SKU_SD", "ORDER_NO_SD", "ROUTING_BARCODE_SD", "QTY_SD", "CLOSED_AT_SM", "SHIPMENT_ID_SM",
    "SHIPMENT_NAME_SM", "TOUR_NAME_SM", "SHIPMENT_TYPE_SM", "TRUCK_LP_SM", "TMS_SLOT_REF", "TMS_SLOT_REF_SM",
    "PICK_SGL_SM", "XD_SGL_SM", "DUMMY_SM", "EMPTY_SM", "SHIP_TO_CODE_SM", "RTN_SGL_SM", "SHIP_TO_MULTI_SM",
    "SHIP_TO_SITE_CODE_CO", "TDEPT_CO", "ORDER_NO_CO", "LOAD_UNIT_TYPE",
]


def window(as_of: datetime, first_day_back: int, last_day_back: int):
    """[as_of's date - first_day_back days + 06:00, as_of's date - last_day_back days + 06:00]."""
    return day_offset(as_of, first_day_back), day_offset(as_of, last_day_back)


def closed_between(col: str, bounds) -> Column:
    lo, hi = bounds
    return F.col(col).between(ntz(lo), ntz(hi))


def shift_headers(shipments: DataFrame, as_of: datetime) -> DataFrame:
    """Shipment headers closed in the shift, e-commerce and untyped ones left out,
    one row per distinct header with its counts summed."""
    shift = shipments.filter(closed_between("closed_at", window(as_of, 2, 1)) & (F.col("shipment_type") != ECOM_TYPE))
    return shift.groupBy(*HEADER_COLUMNS).agg(
        F.sum("pick_sgl").alias("pick_sum"), F.sum("xd_sgl").alias("xd_sum"), F.sum("rtn_sgl").alias("rtn_sum")
    )


def shipment_order(despatch: DataFrame, shipments: DataFrame, orders: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Despatch lines of one shift's shipments with their orders, quantities summed.

    Lines join the shift's headers (unmatched lines drop) and left-join the
    orders created in the last 30 days up to yesterday 06:00 (every row of
    an order matches). Header counts are added once per despatched line.
    """
    sm = shift_headers(shipments, as_of)
    sm = sm.select(*[F.col(c).alias(f"sm_{c}") for c in sm.columns])
    in_shift = sm.select("sm_shipment_id").distinct()
    lines = despatch.join(in_shift, despatch["shipment_id"] == in_shift["sm_shipment_id"], "left_semi")
    lines = lines.groupBy("shipment_id", "sku", "order_no", "routing_barcode").agg(
        F.sum("qty").alias("qty_sum"), F.count(F.lit(1)).alias("n_lines")
    )
    co = orders.filter(closed_between("create_time", window(as_of, 30, 1))).select(
        F.col("order_no").alias("co_order_no"), "ship_to_site_code", "tdept"
    )
    joined = lines.join(sm, lines["shipment_id"] == sm["sm_shipment_id"]).join(
        co, lines["order_no"] == co["co_order_no"], "left"
    )
    keys = ["shipment_id", "sku", "order_no", "routing_barcode"] + [f"sm_{c}" for c in HEADER_COLUMNS] + [
        "ship_to_site_code", "tdept", "co_order_no"
    ]
    g = joined.groupBy(*keys).agg(
        F.sum("qty_sum").alias("QTY_SD"),
        F.sum(F.col("n_lines") * F.col("sm_pick_sum")).alias("PICK_SGL_SM"),
        F.sum(F.col("n_lines") * F.col("sm_xd_sum")).alias("XD_SGL_SM"),
        F.sum(F.col("n_lines") * F.col("sm_rtn_sum")).alias("RTN_SGL_SM"),
    )
    return g.select(
        F.col("shipment_id").alias("SHIPMENT_ID_SD"),
        F.col("sku").alias("SKU_SD"),
        F.col("order_no").alias("ORDER_NO_SD"),
        F.col("routing_barcode").alias("ROUTING_BARCODE_SD"),
        "QTY_SD",
        F.col("sm_closed_at").alias("CLOSED_AT_SM"),
        F.col("sm_shipment_id").alias("SHIPMENT_ID_SM"),
        F.col("sm_shipment_name").alias("SHIPMENT_NAME_SM"),
        F.col("sm_tour_name").alias("TOUR_NAME_SM"),
        F.col("sm_shipment_type").alias("SHIPMENT_TYPE_SM"),
        F.col("sm_truck_lp").alias("TRUCK_LP_SM"),
        F.col("sm_tms_slot_ref").alias("TMS_SLOT_REF"),
        derive_slot_ref("sm_tms_slot_ref", "sm_truck_lp").alias("TMS_SLOT_REF_SM"),
        "PICK_SGL_SM",
        "XD_SGL_SM",
        F.col("sm_dummy").alias("DUMMY_SM"),
        F.col("sm_empty").alias("EMPTY_SM"),
        F.col("sm_ship_to_code").alias("SHIP_TO_CODE_SM"),
        "RTN_SGL_SM",
        F.col("sm_ship_to_multi").alias("SHIP_TO_MULTI_SM"),
        F.col("ship_to_site_code").alias("SHIP_TO_SITE_CODE_CO"),
        F.col("tdept").alias("TDEPT_CO"),
        F.col("co_order_no").alias("ORDER_NO_CO"),
        classify_load_unit("routing_barcode").alias("LOAD_UNIT_TYPE"),
    )


UNIT_KEY = ["ORDER_NO_SD", "ROUTING_BARCODE_SD"]


def _unit_key_join(rows: DataFrame, per_key: DataFrame) -> DataFrame:
    """Left-join per-key figures on (order, barcode); a null in either never matches."""
    pk = per_key.select(*[F.col(c).alias(f"_k_{c}") if c in UNIT_KEY else F.col(c) for c in per_key.columns])
    cond = (rows["ORDER_NO_SD"] == pk["_k_ORDER_NO_SD"]) & (rows["ROUTING_BARCODE_SD"] == pk["_k_ROUTING_BARCODE_SD"])
    return rows.join(pk, cond, "left").drop("_k_ORDER_NO_SD", "_k_ROUTING_BARCODE_SD")


def load_unit_allocation(so: DataFrame) -> DataFrame:
    """Each row's equal share of its (order, barcode) load unit, summed per shipment.

    n = rows sharing the row's (order, barcode); the share is 1/n (null when
    a key part is null). Grouped by close time, shipment, order, department
    and unit type; the business day is the close time's date minus 6 hours.
    """
    sizes = so.filter(F.col("ORDER_NO_SD").isNotNull() & F.col("ROUTING_BARCODE_SD").isNotNull()).groupBy(
        *UNIT_KEY
    ).agg(F.count(F.lit(1)).alias("_n"))
    share = F.lit(1).cast("decimal(38,18)") / F.col("_n").cast("decimal(20,0)")
    rows = _unit_key_join(so, sizes)
    g = rows.groupBy("CLOSED_AT_SM", "SHIPMENT_ID_SD", "ORDER_NO_SD", "TDEPT_CO", "LOAD_UNIT_TYPE").agg(
        F.sum("QTY_SD").alias("singles"), F.round(F.sum(share), 4).cast("decimal(20,4)").alias("load_unit_count")
    )
    return g.select(
        business_day("CLOSED_AT_SM").alias("business_day"),
        "SHIPMENT_ID_SD", "ORDER_NO_SD", "TDEPT_CO", "LOAD_UNIT_TYPE", "singles", "load_unit_count",
    )


def multi_site_shipments(so: DataFrame, min_length: int = 6) -> DataFrame:
    """Each shipment's distinct destination sites, sorted and comma-joined, when
    that list is longer than ``min_length`` characters.

    Sites are made distinct per shipment before they are collected, so the
    collected list is bounded by the site catalogue.
    """
    pairs = so.filter(F.col("SHIP_TO_SITE_CODE_CO").isNotNull()).select(
        "SHIPMENT_ID_SD", "SHIP_TO_SITE_CODE_CO"
    ).distinct()
    lists = pairs.groupBy("SHIPMENT_ID_SD").agg(
        F.array_join(F.array_sort(F.collect_list("SHIP_TO_SITE_CODE_CO")), ",").alias("ship_to_multi_sm")
    )
    return lists.filter(F.length("ship_to_multi_sm") > min_length).select(
        F.col("SHIPMENT_ID_SD").alias("shipment_id_sd"), "ship_to_multi_sm"
    )


def pick_crossdock_split(so: DataFrame, multi: DataFrame) -> DataFrame:
    """Picked (not 'X') and cross-docked ('X') quantities by site and multi-site list.

    Each row carries its whole (order, barcode) key's total of the matching
    kind, so a key with n rows counts n times; rows are first counted per
    (site, list, key) and multiplied by the key totals.
    """
    totals = so.filter(F.col("ORDER_NO_SD").isNotNull() & F.col("ROUTING_BARCODE_SD").isNotNull()).groupBy(
        *UNIT_KEY
    ).agg(
        F.sum(F.when(F.col("LOAD_UNIT_TYPE") != "X", F.col("QTY_SD"))).alias("_pick"),
        F.sum(F.when(F.col("LOAD_UNIT_TYPE") == "X", F.col("QTY_SD"))).alias("_xd"),
    )
    # the view already has a SHIP_TO_MULTI_SM column, and names are case-insensitive
    m = multi.select(F.col("shipment_id_sd").alias("_m_id"), F.col("ship_to_multi_sm").alias("_m_list"))
    tagged = so.select("SHIPMENT_ID_SD", "SHIP_TO_SITE_CODE_CO", *UNIT_KEY).join(
        m, so["SHIPMENT_ID_SD"] == m["_m_id"], "left"
    )
    counted = tagged.groupBy("SHIP_TO_SITE_CODE_CO", "_m_list", *UNIT_KEY).agg(F.count(F.lit(1)).alias("_c"))
    rows = _unit_key_join(counted, totals)
    g = rows.groupBy("SHIP_TO_SITE_CODE_CO", "_m_list").agg(
        F.sum(F.col("_c") * F.col("_pick")).alias("Pick_Sgl"), F.sum(F.col("_c") * F.col("_xd")).alias("XD_Sgl")
    )
    return g.select(
        "Pick_Sgl",
        "XD_Sgl",
        F.col("SHIP_TO_SITE_CODE_CO").alias("Ship_To_site_Code_CO"),
        F.col("_m_list").alias("ship_to_multi_sm"),
    )


def sku_repeats(so: DataFrame) -> DataFrame:
    """SKUs on more than one shipment-order row, most frequent first."""
    return (
        so.groupBy("SKU_SD")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .orderBy(F.col("row_count").desc())
    )


def despatch_shift_count(despatch: DataFrame, shipments: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Despatch lines joined to every header row closed in the shift, counted.

    Computed as the sum over shipments of (lines x header rows), so a
    shipment with two header rows counts its lines twice without the join
    ever materialising the pairs.
    """
    headers = shipments.filter(
        closed_between("closed_at", window(as_of, 2, 1)) & (F.col("shipment_type") != RECONCILE_EXCLUDED_TYPE)
    ).groupBy("shipment_id").agg(F.count(F.lit(1)).alias("_h"))
    lines = despatch.filter(F.col("shipment_id").isNotNull()).groupBy("shipment_id").agg(F.count(F.lit(1)).alias("_l"))
    return lines.join(headers, "shipment_id").agg(
        F.coalesce(F.sum(F.col("_l") * F.col("_h")), F.lit(0)).cast("bigint").alias("line_count")
    )


def flag_shipments(shipments: DataFrame, picking_ids: DataFrame, id_col: str = "shipment_id") -> DataFrame:
    """Set dummy and empty flags on shipment headers, in four ordered updates.

    dummy = 1 for names starting 'DUM', then 0 where still null; empty = 1
    where the id is NOT IN the picking list (SQL rules: a null in the list
    makes nothing qualify), then 0 where still null.
    """
    df = update_where(shipments, F.col("shipment_name").startswith("DUM"), {"dummy": F.lit(1)})
    df = update_where(df, F.col("dummy").isNull(), {"dummy": F.lit(0)})
    cond, marked = not_in(df, "shipment_id", picking_ids, id_col)
    df = marked.withColumn("empty", F.when(cond, F.lit(1)).otherwise(F.col("empty")).cast("int")).drop("_present")
    df = update_where(df, F.col("empty").isNull(), {"empty": F.lit(0)})
    return df.select(*shipments.columns)


def sbs_trucks(shipments: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Last week's shipments whose plate starts with 'SBS', by plate descending."""
    return (
        shipments.filter(closed_between("closed_at", window(as_of, 7, 0)) & F.col("truck_lp").startswith("SBS"))
        .select("shipment_id", "closed_at", "truck_lp", "tms_slot_ref", "shipment_type")
        .orderBy(F.col("truck_lp").desc())
    )


def load_unit_classes(despatch: DataFrame) -> DataFrame:
    return despatch.select("id", "routing_barcode", classify_load_unit("routing_barcode").alias("load_unit_type"))


def slot_refs(shipments: DataFrame) -> DataFrame:
    return shipments.select(
        "shipment_id", "truck_lp", "tms_slot_ref", derive_slot_ref("tms_slot_ref", "truck_lp").alias("tms_slot_ref_sm")
    )


def fill_order_departments(orders: DataFrame, headers: DataFrame) -> DataFrame:
    """Each order takes its department from the header lookup; nothing is inserted."""
    return merge_update_only(orders, headers.select("order_no", "tdept"), "order_no", "tdept")


def order_status(orders: DataFrame, despatch: DataFrame, shipments: DataFrame) -> DataFrame:
    """What has been despatched for each order, on how many shipments, what is open and how long it took.

    One row per order number. Lines that overlapping extracts repeat count once. A line is open while its shipment is
    unknown or not closed. ``lead_hours`` runs from the order's creation to its last closing. Lines are summed per
    order and shipment before they meet the shipments, so a hot order or shipment stays small.
    """
    closed = shipments.groupBy("shipment_id").agg(F.max("closed_at").alias("closed_at"))
    lines = despatch.distinct().groupBy("order_no", "shipment_id").agg(F.count("*").alias("lines"), F.sum("qty").alias("qty"))
    done = lines.join(closed, "shipment_id", "left").groupBy("order_no").agg(
        F.sum("lines").alias("line_count"),
        F.sum("qty").alias("qty"),
        F.count("shipment_id").alias("shipment_count"),
        F.sum(F.when(F.col("closed_at").isNull(), F.col("lines"))).alias("open_lines"),
        F.max("closed_at").alias("last_closed_at"),
    )
    created = orders.groupBy("order_no").agg(F.min("create_time").alias("created_at"))
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("last_closed_at", "created_at")]
    return created.join(done, "order_no", "left").select(
        "order_no",
        "created_at",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("line_count", "qty", "shipment_count", "open_lines")],
        "last_closed_at",
        ((micros[0] - micros[1]) / 3.6e9).alias("lead_hours"),
    )


def count_gaps(shipments: DataFrame, despatch: DataFrame) -> DataFrame:
    """Each shipment's hand-kept picked and cross-docked counts beside what was despatched, for all shipments.

    Counts of several headers of a shipment add up. Despatch lines that overlapping extracts repeat count once.
    Missing counts and missing sides are 0.
    """
    cross_docked = classify_load_unit("routing_barcode") == "X"
    quantity = F.coalesce("qty", F.lit(0))
    zero = F.lit(0).cast("long")
    lines = despatch.distinct().select(
        "shipment_id", F.lit(False).alias("header"), zero.alias("pick_header"), zero.alias("xd_header"),
        F.when(cross_docked, 0).otherwise(quantity).alias("pick_lines"), F.when(cross_docked, quantity).otherwise(0).alias("xd_lines"),
    )
    headers = shipments.select(
        "shipment_id", F.lit(True).alias("header"), F.coalesce("pick_sgl", zero).alias("pick_header"),
        F.coalesce("xd_sgl", zero).alias("xd_header"), zero.alias("pick_lines"), zero.alias("xd_lines"),
    )
    counts = ("pick_header", "pick_lines", "xd_header", "xd_lines")
    sums = headers.unionByName(lines).where("shipment_id IS NOT NULL").groupBy("shipment_id").agg(
        F.max("header").alias("has_header"), F.max(~F.col("header")).alias("has_lines"), *[F.sum(c).alias(c) for c in counts]
    )
    return sums.select(
        "shipment_id", "has_header", "has_lines",
        "pick_header", "pick_lines", (F.col("pick_header") - F.col("pick_lines")).alias("pick_gap"),
        "xd_header", "xd_lines", (F.col("xd_header") - F.col("xd_lines")).alias("xd_gap"),
    )
