"""Profile jobs against DuckDB SQL, plus document edge cases on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshift.plans import profiles as p
from lakeshift.plans import profiles_jobs as jobs


def test_whole_number_rule(spark):
    # made-up documents covering each drifting value form
    docs = [
        ("f1", '{"visitorId": 7, "topProductPurchases": [{"productId": " 12 ", "itemsPurchasedLast12Months": 3}]}'),
        ("f1", '{"visitorId": "guest-x", "topProductPurchases": [{"productId": "n/a", "itemsPurchasedLast12Months": ""}]}'),
        ("f1", '{"visitorId": "-8", "topProductPurchases": [{"productId": "+4"}]}'),
        ("f2", '{"visitorId": "9", "topProductPurchases": []}'),
        ("f2", '{"visitorId": "10", "topProductPurchases": null}'),
        ("f2", '{"visitorId": "11"}'),
    ]
    df = spark.createDataFrame(docs, "file_name string, doc string")
    items = sorted((tuple(r) for r in p.purchase_items(df).collect()), key=str)
    assert items == sorted([("f1", -8, 0, 4, None), ("f1", 7, 0, 12, 3), ("f1", None, 0, None, None)], key=str)
    fields = {r.visitor_id_text: r.item_count for r in p.purchases_json_fields(df).collect()}
    assert fields == {"7": 1, "guest-x": 1, "-8": 1, "9": 0, "10": None, "11": None}


def test_profile_fan_out(spark):
    # made-up: one user with two purchases and three preferences gives six rows
    purchases = spark.createDataFrame(
        [("f", '{"visitorId": "1", "topProductPurchases": [{"productId": "5", "itemsPurchasedLast12Months": "2"},'
               ' {"productId": "6", "itemsPurchasedLast12Months": "1"}]}'),
         ("f", '{"visitorId": null, "topProductPurchases": [{"productId": "9", "itemsPurchasedLast12Months": "1"}]}')],
        "file_name string, doc string",
    )
    prefs = spark.createDataFrame(
        [("c1", [5, 7, 8], None, 1), ("c2", [], None, 2), ("c3", [3], None, None)], p.PREFERENCES_SCHEMA
    )
    rows = p.profile_rows(p.merged_profiles(purchases, prefs)).collect()
    user1 = [r for r in rows if r.UserId == 1]
    assert len(user1) == 6 and all(r.IsTopProduct and r.IsPreferredProduct for r in user1)
    # the null visitor never matches; the null-user cart survives on its own
    others = sorted(((r.UserId, r.ProductId, r.IsTopProduct) for r in rows if r.UserId != 1), key=str)
    assert others == [(None, 3, False), (None, 9, True)]


def test_a_file_of_merged_profiles_holds_few_rows(spark, source_dir, monkeypatch):
    monkeypatch.setattr(p, "ROWS_PER_FILE", 1000)
    merged = jobs.profile_merge(spark, source_dir)
    per_file = merged.groupBy(F.input_file_name()).count().agg(F.sum("count"), F.max("count")).first()
    assert per_file[0] > 1000 and per_file[1] <= 1000


def test_equal_rows_are_numbered_one_by_one_but_sorted_once(spark):
    rows = [(1, 7, 9, True, True)] * 3 + [(1, 8, 5, True, False)] + [(1, 9, 4, True, True)] * 4 + [(None, 7, None, True, True)] * 6
    profiles = spark.createDataFrame(rows, "UserId int, ProductId int, ItemsPurchasedLast12Months int, IsTopProduct boolean, IsPreferredProduct boolean")
    top = p.top_products_per_user(profiles)
    assert sorted(map(tuple, top.collect()), key=str) == sorted([(1, 7, 9)] * 3 + [(1, 9, 4)] + [(None, 7, None)] * 5, key=str)
    assert "Aggregate" in top._jdf.queryExecution().optimizedPlan().toString()
