"""Checked file loads, tables and views over files, and reports built on them."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshift.plans import profiles, profiles_jobs, racing_jobs, ratings, report_sql, shipments_jobs, trips, trips_forecast, trips_jobs
from lakeshift.plans import trips_warehouse as w
from lakeshift.storage import Layers, new_run_folder
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name, job", [
    ("zone_flow_daily", trips_jobs.zone_flow_daily), ("results_corrections", racing_jobs.results_corrections),
    ("shipment_count_check", shipments_jobs.shipment_count_check), ("product_companions", profiles_jobs.product_companions),
])
def test_reports(spark, source_dir, duck, name, job):
    assert_same_rows(job(spark, source_dir), duck, report_sql(name))


# ------------------------------------------------------------------ broken CSV lines

GOOD = "2,2020-01-05T10:00:00,2020-01-05T10:20:00,N,1,7,8,1,2.5,10.0,0,0.5,1,0,,0.3,12.5,1,1,2.75"
SHORT, LONG, BAD = GOOD.rsplit(",", 2)[0], GOOD + ",x", GOOD.replace("10.0", "n/a")


def csv_months(spark, *months):
    """Monthly files with a header; each month is a list of lines, all made up for the test."""
    root, header = new_run_folder(spark, "csv"), ",".join(f.split()[0] for f in trips.TRIPS_SCHEMA.split(", ")[:-2])
    for number, lines in enumerate(months, 1):
        rows = spark.createDataFrame([(line,) for line in [header, *lines]], "value string").coalesce(1)
        rows.write.text(f"{root}/year=2020/month={number:02}")
    return root


def test_broken_lines_are_set_aside(spark):
    root, layers = csv_months(spark, [GOOD, SHORT, GOOD], [LONG, BAD, GOOD.replace(",1,1,2.75", ",,,")]), Layers.fresh(spark, "checked")
    table, rejects = layers.path("bronze", "trips"), layers.path("rejects", "trips")
    report = w.load_checked_csv(spark, root, table, rejects, max_rejected=0.5).orderBy("month").collect()
    assert [tuple(r) for r in report] == [("2020", "01", 3, 2, 1, 0, 0, 25.0), ("2020", "02", 3, 1, 0, 1, 1, 12.5)]
    kept = {r["line"]: r["fault"] for r in spark.read.parquet(rejects).collect()}
    assert kept == {SHORT: "too_short", LONG: "too_long", BAD: "unreadable"}
    row = spark.read.parquet(table).where("month = 1").first()
    assert (row["lpep_pickup_datetime"], row["fare_amount"], row["trip_type"]) == (datetime(2020, 1, 5, 10), 10.0, 1)
    with pytest.raises(trips.TooManyRejectsError):
        w.load_checked_csv(spark, csv_months(spark, [SHORT]), table, rejects)
    assert spark.read.parquet(table).count() == 3


def test_a_load_without_broken_lines(spark):
    layers = Layers.fresh(spark, "checked")
    report = w.load_checked_csv(spark, csv_months(spark, [GOOD]), layers.path("a", "t"), layers.path("a", "r"))
    assert [tuple(r) for r in report.collect()] == [("2020", "01", 1, 1, 0, 0, 0, 12.5)]


# ------------------------------------------------------------------ escaped text

def test_escaped_texts_come_back_exactly(spark):
    texts = ["", "\\", "a\\", "\\N", ",", "\\,", "x\\\\,y", "a\nb\rc", " é😀\u2028 ", "\\n", "long, \\" * 20_000, None]
    path, table = new_run_folder(spark, "escaped"), new_run_folder(spark, "reviews")

    def written(text):
        if text is None:
            return "\\N"
        return text.replace("\\", "\\\\").replace(",", "\\,").replace("\n", "\\n").replace("\r", "\\r")

    days = ["2024-02-29", "2023-02-29", "31/02/2026", "2024-2-9", None]
    lines = [",".join([str(i), written(t), "7", written(days[i % 5]), written(t)]) for i, t in enumerate(texts)]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
    rows = {int(r["cart_id"]): r for r in profiles.load_reviews(spark, path, table).collect()}
    assert [rows[i]["review_text"] for i in range(len(texts))] == texts == [rows[i]["source"] for i in range(len(texts))]
    assert [rows[i]["review_date"] for i in range(5)] == [date(2024, 2, 29), None, None, None, None]


# ------------------------------------------------------------------ tables and views

def test_warehouse_follows_its_files(spark, source_dir, duck):
    report = w.refresh_warehouse(spark, source_dir)
    assert_same_rows(report, duck, report_sql("trips_warehouse_months"))
    other = spark.newSession().table("global_temp.trips_warehouse_months")
    assert sorted(map(tuple, other.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)

    assert spark.catalog.getTable("silver.trips").tableType == "EXTERNAL"
    path = spark.sql("DESCRIBE TABLE EXTENDED silver.trips").where("col_name = 'Location'").first()["data_type"]
    before = spark.table("silver.vw_trips").count()
    spark.sql("DROP TABLE silver.trips")
    w.define_table(spark, "silver", "trips", path, trips.silver_schema())
    assert spark.table("silver.vw_trips").count() == before

    january = trips.read_trips(spark, source_dir).where("year = '2020' AND month = '01'")
    trips.build_silver(spark, january.limit(5), path, [("2020", "01")])
    trips.build_silver(spark, january.limit(3).withColumn("year", F.lit("2031")), path, [("2031", "01")])
    w.show_new_months(spark, "silver.trips")
    months = {tuple(r)[:2]: r["count"] for r in spark.table("silver.vw_trips").groupBy("year", "month").count().collect()}
    assert months["2020", "01"] == 5 and months["2031", "01"] == 3


def test_a_table_that_owns_its_files_is_not_replaced(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept LOCATION '" + new_run_folder(spark, "kept") + "'")
    spark.range(3).write.mode("overwrite").saveAsTable("kept.own")
    with pytest.raises(ValueError):
        w.define_table(spark, "kept", "own", new_run_folder(spark, "x"), "id LONG, year STRING, month STRING")
    assert spark.table("kept.own").count() == 3
    spark.sql("DROP DATABASE kept CASCADE")


def test_zone_flow_with_one_known_end(spark):
    at = datetime(2020, 1, 1, 23, 50), datetime(2020, 1, 2, 0, 10)
    rows = spark.createDataFrame([(1, 2, *at), (1, None, *at), (None, None, *at), (3, 3, at[0], None)],
                                 "PULocationID int, DOLocationID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz")
    day = date(2020, 1, 1), date(2020, 1, 2)
    assert sorted(map(tuple, trips.zone_flow(rows, 2).collect())) == [(1, day[0], 1, 0, -1), (2, day[1], 0, 1, 1), (3, day[0], 1, 0, -1)]
    assert sorted(map(tuple, trips.zone_flow(rows, 1).collect())) == [(1, day[0], 2, 0, -2), (2, day[1], 0, 1, 1), (3, day[0], 1, 0, -1)]


# ------------------------------------------------------------------ forecast and ratings

def test_forecast_beats_plain_repetition(spark, source_dir):
    rows = trips.read_trips(spark, source_dir)
    start = F.lit(trips_forecast.DEFAULT_START).cast("timestamp_ntz")
    found = trips_forecast.forecast_demand(rows, trips_forecast.DEFAULT_START).toPandas()
    assert len(found) == 168 * found["location_id"].nunique() and (found["expected_trips"] >= 0).all()
    past = trips_forecast.forecast_demand(rows.where(F.col("lpep_pickup_datetime") < start), trips_forecast.DEFAULT_START).toPandas()
    assert past["trips"].sum() == 0
    order = ["location_id", "hour"]
    assert np.allclose(past.sort_values(order)["expected_trips"], found.sort_values(order)["expected_trips"])
    error = ((found["expected_trips"] - found["trips"]) ** 2).mean()
    earlier = trips_forecast.forecast_demand(rows, datetime(2021, 6, 17)).toPandas()
    earlier["hour"] += np.timedelta64(7, "D")
    both = found.merge(earlier, on=order, how="left", suffixes=("", "_before")).fillna({"trips_before": 0})
    assert error < 0.75 * ((both["trips_before"] - both["trips"]) ** 2).mean()


def test_ratings_minimise_the_penalised_errors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, i // 6, int(d), int(t), int(p), f"2024-0{1 + i % 3}-01") for i, (d, t, p) in enumerate(zip(rng.integers(0, 12, 90), rng.integers(50, 55, 90), rng.integers(1, 15, 90)))]
    results = spark.createDataFrame(rows + rows[:5], "resultId long, raceId long, driverId long, constructorId long, position int, file_date string")
    names = spark.createDataFrame([(1, "one")], "id long, name string")
    got = {(r["kind"], r["id"]): r["rating"] for r in ratings.driver_team_ratings(spark, results, names, names).collect()}
    scored = [tuple(r) for r in ratings.scored_results(results).collect()]
    assert len(scored) == len({(r[1], r[2]) for r in rows})
    columns = sorted({("driver", d) for d, _, _ in scored} | {("team", t) for _, t, _ in scored})
    x = np.array([[c in (("driver", d), ("team", t)) for c in columns] for d, t, _ in scored], float)
    y = np.array([s for *_, s in scored])
    best = np.linalg.solve(x.T @ x + np.eye(len(columns)), x.T @ (y - y.mean())) + y.mean()
    assert np.allclose([got[c] for c in columns], best) and len(got) == len(columns)


# ------------------------------------------------------------------ layers without rows
