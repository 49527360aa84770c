"""Column helpers, change operators and catalog objects on small hand-built rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from lakeshift.functions import columns as c
from lakeshift.operators import changes, relational


def test_month_end_arithmetic(spark):
    df = spark.createDataFrame([(date(2021, 2, 28),), (date(2021, 1, 15),), (None,)], "d date")
    got = [r[0] for r in df.select(c.add_months_keep_end("d", -6)).collect()]
    assert got == [date(2020, 8, 31), date(2020, 7, 15), None]


def test_whole_days_and_business_day(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 12, 10, 10, 0),), (datetime(2026, 12, 15, 9, 0),), (datetime(2026, 12, 16, 0, 0),)],
        "t timestamp_ntz",
    )
    days = [r[0] for r in df.select(c.whole_days_since("t", datetime(2026, 12, 15, 9, 30))).collect()]
    assert days == [4, 0, 0]
    bd = [r[0] for r in df.select(c.business_day("t")).collect()]
    assert bd == [date(2026, 12, 10), date(2026, 12, 15), date(2026, 12, 15)]


def test_strip_accents_and_split(spark):
    df = spark.createDataFrame([("Bellmöor",), ("ÉLAN Park",), (None,)], "s string")
    assert [r[0] for r in df.select(c.strip_accents("s")).collect()] == ["bellmoor", "elan park", None]
    parts = df.select(c.split_part("s", " ", 0), c.split_part("s", " ", 1)).collect()
    assert [tuple(r) for r in parts] == [("Bellmöor", None), ("ÉLAN", "Park"), (None, None)]


def test_update_delete_and_insert_only(spark):
    t = spark.createDataFrame([(1, 3, 10.0), (2, 12, 1.0), (3, None, 5.0)], "k int, position int, points double")
    up = changes.update_where(t, F.col("position") <= 10, {"points": 11 - F.col("position")})
    assert sorted(tuple(r) for r in up.collect()) == [(1, 3, 8.0), (2, 12, 1.0), (3, None, 5.0)]
    kept = changes.delete_where(up, F.col("position") > 10)
    assert sorted(r.k for r in kept.collect()) == [1, 3]
    restored = changes.merge_insert_only(kept, up, ["k"])
    assert sorted(tuple(r) for r in restored.collect()) == sorted(tuple(r) for r in up.collect())


def test_audited_merge_three_days(spark):
    # made-up daily extracts: ids 1-3, then 2-4 changed, then 1 and 5
    def day(rows):
        return spark.createDataFrame(rows, "id int, v string")

    def clock(d):
        return F.lit(d).cast("date")

    empty = spark.createDataFrame([], "id int, v string, created date, updated date")
    t = changes.merge_audited(empty, day([(1, "a"), (2, "b"), (3, "c")]), ["id"], ["v"], clock("2024-01-01"), "created", "updated")
    t = changes.merge_audited(t, day([(2, "B"), (3, "C"), (4, "D")]), ["id"], ["v"], clock("2024-01-02"), "created", "updated")
    t = changes.merge_audited(t, day([(1, "A"), (5, "E")]), ["id"], ["v"], clock("2024-01-03"), "created", "updated")
    got = {r.id: (r.v, str(r.created), str(r.updated)) for r in t.collect()}
    assert got == {
        1: ("A", "2024-01-01", "2024-01-03"),
        2: ("B", "2024-01-01", "2024-01-02"),
        3: ("C", "2024-01-01", "2024-01-02"),
        4: ("D", "2024-01-02", "None"),
        5: ("E", "2024-01-03", "None"),
    }


def test_upsert_is_idempotent_and_keeps_other_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, 10, "a"), (2, 10, "b"), (3, 20, "c")], "k long, part long, v string")
    changes.upsert_into(spark, first, path, ["k", "part"], ["part"])
    change = spark.createDataFrame([(2, 10, "B"), (4, 10, "d")], "k long, part long, v string")
    for _ in range(2):
        changes.upsert_into(spark, change, path, ["k", "part"], ["part"])
        got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
        assert got == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]


def test_close_latest_open(spark):
    log = spark.createDataFrame(
        [(1, "a", None), (2, "a", None), (3, "b", datetime(2024, 1, 1)), (4, "b", None), (5, "c", datetime(2024, 1, 2))],
        "run_id long, process string, end_time timestamp_ntz",
    )
    out = {r.run_id: r.end_time for r in changes.close_latest_open(log, c.ntz(datetime(2024, 2, 1))).collect()}
    assert out[2] == datetime(2024, 2, 1) and out[1] is None and out[4] == datetime(2024, 2, 1)
    assert out[3] == datetime(2024, 1, 1) and out[5] == datetime(2024, 1, 2)


def test_describe_and_widths(spark):
    df = spark.createDataFrame([(1, "ab  "), (3, None), (None, "xyz")], "n int, s string")
    d = {r.summary: r.n for r in relational.describe_numeric(df, ["n"]).collect()}
    assert d == {"count": 2.0, "mean": 2.0, "stddev": 2 ** 0.5, "min": 1.0, "max": 3.0}
    w = {r.column_name: (r.data_type, r.max_length) for r in relational.column_widths(df).collect()}
    assert w == {"n": ("int", 1), "s": ("string", 3)}


def test_catalog_objects(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "id int, v string")
    path = str(tmp_path / "ext")
    df.write.parquet(path)
    spark.catalog.createTable("ls_external_probe", path=path, source="parquet")
    assert spark.table("ls_external_probe").count() == 1
    df.createOrReplaceTempView("ls_view_probe")
    df.createOrReplaceGlobalTempView("ls_global_probe")
    assert spark.sql("SELECT count(*) FROM ls_view_probe").first()[0] == 1
    assert spark.sql("SELECT count(*) FROM global_temp.ls_global_probe").first()[0] == 1
    spark.sql("CREATE OR REPLACE VIEW ls_perm_probe AS SELECT id FROM ls_external_probe")
    assert spark.table("ls_perm_probe").count() == 1
    spark.sql("DROP VIEW ls_perm_probe")
    spark.sql("DROP TABLE ls_external_probe")
    assert spark.read.parquet(path).count() == 1
