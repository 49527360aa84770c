"""Maintained tables keep what a change does not concern, compared row by row."""

from __future__ import annotations

from datetime import datetime

import pytest

from lakeshift.operators import snapshots
from lakeshift.operators.changes import DuplicateKeyError, fold_changes, not_in, upsert_into
from lakeshift.storage import new_run_folder, try_read


def test_rows_without_a_partition_value_survive(spark):
    path = new_run_folder(spark, "upsert")
    first = spark.createDataFrame([(1, None, "a"), (2, "01", "b")], "id long, month string, v string")
    upsert_into(spark, first, path, ["id", "month"], ["month"])
    upsert_into(spark, spark.createDataFrame([(3, None, "c"), (2, "01", "B")], first.schema), path, ["id", "month"], ["month"])
    found = try_read(spark, path, ["month"]).select("id", "month", "v").orderBy("id")
    assert [tuple(r) for r in found.collect()] == [(1, None, "a"), (2, "01", "B"), (3, None, "c")]


def test_a_version_without_rows_is_listed(spark):
    root = new_run_folder(spark, "versions")
    rows = spark.createDataFrame([(1,)], "id long")
    snapshots.commit(spark, root, rows, datetime(2025, 1, 1), "load")
    snapshots.commit(spark, root, rows.limit(0), datetime(2025, 1, 2), "delete")
    assert sorted((r["version"], r["row_count"]) for r in snapshots.history(spark, root).collect()) == [(0, 1), (1, 0)]
    assert dict(snapshots.as_of_version(spark, root, 0, keep_version_columns=True).dtypes)["version"] == "bigint"


def test_nothing_is_in_an_empty_list(spark):
    rows = spark.createDataFrame([(1,), (None,)], "id long")
    condition, marked = not_in(rows, "id", rows.limit(0), "id")
    assert marked.filter(condition).count() == 2


def test_a_key_that_repeats_in_one_drop_is_no_series_of_changes(spark):
    rows = spark.createDataFrame([(1, "a", "2025-03-02"), (1, "b", "2025-03-02")], "id long, v string, file_date string")
    with pytest.raises(DuplicateKeyError):
        fold_changes(rows, ["id"], "file_date", ["v"], "again")
