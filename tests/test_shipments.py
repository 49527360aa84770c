"""Shipment jobs against DuckDB SQL, plus the hand-made allocation and flag cases."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeshift.functions.columns import classify_load_unit, derive_slot_ref
from lakeshift.plans import shipments as s
from lakeshift.plans import shipments_jobs as jobs


def test_barcode_classes(spark):
    codes = ["45" + "0" * 30, "8100000000", "451", "5000000000", "81", None]
    df = spark.createDataFrame([(c,) for c in codes], "b string")
    assert [r[0] for r in df.select(classify_load_unit("b")).collect()] == ["X", "C", "T", "P", "O", "O"]


def test_slot_ref(spark):
    df = spark.createDataFrame(
        [(None, "SBS12345678901"), ("KEEP", "SBS12345678901"), (None, " SBS1234567890"), (None, "SBS1"), (None, None)],
        "slot string, plate string",
    )
    got = [r[0] for r in df.select(derive_slot_ref("slot", "plate")).collect()]
    assert got == ["SBS-5678901", "KEEP", "SBS-4567890", None, None]


def so_rows(spark, rows):
    schema = ", ".join(f"{c} string" for c in s.SHIPMENT_ORDER_COLUMNS)
    df = spark.createDataFrame([tuple(r.get(c) for c in s.SHIPMENT_ORDER_COLUMNS) for r in rows], schema)
    return df.withColumns(
        {"QTY_SD": F.col("QTY_SD").cast("bigint"), "CLOSED_AT_SM": F.col("CLOSED_AT_SM").cast("timestamp_ntz")}
    )


def test_allocation_and_pick_totals(spark):
    base = {"SHIPMENT_ID_SD": "S1", "ORDER_NO_SD": "O1", "ROUTING_BARCODE_SD": "B1", "LOAD_UNIT_TYPE": "O",
            "CLOSED_AT_SM": "2026-12-14 05:00:00", "SHIP_TO_SITE_CODE_CO": "1234"}
    rows = [dict(base, QTY_SD=str(q), SKU_SD=f"K{q}") for q in (1, 2, 3)]
    rows.append(dict(base, QTY_SD="4", ORDER_NO_SD=None))
    so = so_rows(spark, rows)
    alloc = {(r.ORDER_NO_SD, r.business_day): (r.singles, r.load_unit_count) for r in s.load_unit_allocation(so).collect()}
    assert float(alloc[("O1", datetime(2026, 12, 13).date())][1]) == 1.0
    assert alloc[(None, datetime(2026, 12, 13).date())] == (4, None)
    split = s.pick_crossdock_split(so, s.multi_site_shipments(so)).collect()
    assert [(r.Pick_Sgl, r.XD_Sgl) for r in split] == [(18, None)]


def test_multi_site_lists(spark):
    rows = [{"SHIPMENT_ID_SD": "A", "SHIP_TO_SITE_CODE_CO": "1234"},
            {"SHIPMENT_ID_SD": "B", "SHIP_TO_SITE_CODE_CO": "5678"}, {"SHIPMENT_ID_SD": "B", "SHIP_TO_SITE_CODE_CO": "1234"},
            {"SHIPMENT_ID_SD": "C", "SHIP_TO_SITE_CODE_CO": "12"}, {"SHIPMENT_ID_SD": "C", "SHIP_TO_SITE_CODE_CO": "34"}]
    got = [tuple(r) for r in s.multi_site_shipments(so_rows(spark, rows)).collect()]
    assert got == [("B", "1234,5678")]


def test_not_in_with_null_in_list(spark):
    ships = spark.createDataFrame(
        [("1", None, "DUMx", 0, None, None), ("2", None, "n", 0, None, None), ("3", None, "n", 0, None, 5)],
        "shipment_id string, closed_at timestamp_ntz, shipment_name string, pick_sgl bigint, dummy int, empty int",
    )
    no_null = spark.createDataFrame([("1",)], "shipment_id string")
    with_null = spark.createDataFrame([("1",), (None,)], "shipment_id string")
    a = {r.shipment_id: (r.dummy, r.empty) for r in s.flag_shipments(ships, no_null).collect()}
    assert a == {"1": (1, 0), "2": (0, 1), "3": (0, 1)}
    b = {r.shipment_id: (r.dummy, r.empty) for r in s.flag_shipments(ships, with_null).collect()}
    assert b == {"1": (1, 0), "2": (0, 0), "3": (0, 5)}


def test_shift_edges_are_inclusive(spark):
    heads = spark.createDataFrame(
        [("A", datetime(2026, 12, 14, 6, 0, 0), "STORE"), ("B", datetime(2026, 12, 13, 6, 0, 0), "STORE"),
         ("C", datetime(2026, 12, 14, 6, 0, 1), "STORE"), ("D", datetime(2026, 12, 13, 12, 0, 0), None)],
        "shipment_id string, closed_at timestamp_ntz, shipment_type string",
    )
    for c in s.HEADER_COLUMNS + ["pick_sgl", "xd_sgl", "rtn_sgl"]:
        if c not in heads.columns:
            heads = heads.withColumn(c, F.lit(None).cast("string"))
    got = sorted(r.shipment_id for r in s.shift_headers(heads, datetime(2026, 12, 15, 9, 30)).collect())
    assert got == ["A", "B"]
    # the 06:00:00 edge also belongs to the next shift
    nxt = sorted(r.shipment_id for r in s.shift_headers(heads, datetime(2026, 12, 16, 1, 0)).collect())
    assert "A" in nxt
