"""Properties checked on generated inputs: idempotent upserts, complete splits, whole shares."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshift.operators.changes import dedup_by_key, upsert_into
from lakeshift.plans import shipments as s
from lakeshift.plans import trips as t

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.integers(min_value=0, max_value=6)
rows = st.lists(st.tuples(keys, st.integers(0, 2), st.text("abc", max_size=2)), min_size=1, max_size=12)


@SETTINGS
@given(first=rows, change=rows)
def test_upsert_equals_dictionary_update_and_is_idempotent(spark, first, change):
    schema = "k long, part long, v string"
    base = {(k, p): v for k, p, v in first}
    delta = {(k, p): v for k, p, v in change}
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    upsert_into(spark, spark.createDataFrame([(k, p, v) for (k, p), v in base.items()], schema), path, ["k", "part"], ["part"])
    src = spark.createDataFrame([(k, p, v) for (k, p), v in delta.items()], schema)
    expected = {**base, **delta}
    for _ in range(2):
        upsert_into(spark, src, path, ["k", "part"], ["part"])
        got = {(r.k, r.part): r.v for r in spark.read.parquet(path).collect()}
        assert got == expected


@SETTINGS
@given(data=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9), st.integers(0, 5)), min_size=1, max_size=20))
def test_dedup_keeps_the_smallest_row_per_key(spark, data):
    df = spark.createDataFrame(data, "k int, o int, v int")
    got = {r.k: (r.o, r.v) for r in dedup_by_key(df, ["k"], ["o"]).collect()}
    want = {}
    for k, o, v in data:
        want[k] = min(want.get(k, (o, v)), (o, v))
    assert got == want


widths = st.text(alphabet="abcdéö ", max_size=20)


@SETTINGS
@given(data=st.lists(st.tuples(st.integers(-40000, 40000), widths, widths, widths), min_size=1, max_size=15))
def test_accepted_plus_rejected_equals_input(spark, data):
    zones = spark.createDataFrame(data, t.ZONES_SCHEMA)
    accepted, rejected = t.validate_zone_widths(zones)
    assert accepted.count() + rejected.count() == len(data)
    assert rejected.filter(F.length("borough") <= 15).filter(F.length("service_zone") <= 15).filter(
        F.col("location_id").between(-32768, 32767)
    ).count() == 0


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(["O1", "O2", None]), st.sampled_from(["B1", "B2"]), st.integers(1, 9)), min_size=1, max_size=15))
def test_load_unit_shares_sum_to_whole_units(spark, data):
    schema = ", ".join(f"{c} string" for c in s.SHIPMENT_ORDER_COLUMNS)
    rows = [tuple({"ORDER_NO_SD": o, "ROUTING_BARCODE_SD": b, "QTY_SD": str(q), "SHIPMENT_ID_SD": f"S{i % 3}",
                   "CLOSED_AT_SM": "2026-12-14 05:00:00", "LOAD_UNIT_TYPE": "O"}.get(c) for c in s.SHIPMENT_ORDER_COLUMNS)
            for i, (o, b, q) in enumerate(data)]
    so = spark.createDataFrame(rows, schema).withColumns(
        {"QTY_SD": F.col("QTY_SD").cast("bigint"), "CLOSED_AT_SM": F.col("CLOSED_AT_SM").cast("timestamp_ntz")}
    )
    alloc = s.load_unit_allocation(so)
    total = alloc.agg(F.sum("load_unit_count")).first()[0]
    units = {(o, b) for o, b, _ in data if o is not None}
    # each (order, barcode) unit contributes exactly one, up to the 4-place rounding of each group
    assert abs(float(total or 0) - len(units)) <= 0.0001 * alloc.count()
