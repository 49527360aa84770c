"""Racing pipeline: drop-by-drop replay against single-statement DuckDB SQL."""

from __future__ import annotations

from datetime import datetime

import pytest

from lakeshift.operators.changes import DuplicateKeyError
from lakeshift.plans import racing_jobs as jobs
from lakeshift.plans import report_sql
from lakeshift.storage import Layers
from tests.compare import assert_same_rows

CLOCK = datetime(2025, 12, 8, 12, 0, 0)


def test_duplicate_merge_key_fails(spark):
    layers = Layers.fresh(spark, "test-dup")
    rows = spark.createDataFrame([(1, 1, "a"), (1, 1, "b")], "result_id long, race_id long, v string")
    from lakeshift.operators.changes import upsert_into

    with pytest.raises(DuplicateKeyError):
        upsert_into(spark, rows, layers.path("processed", "t"), ["result_id", "race_id"], ["race_id"])


def test_ingest_all_files_counts(spark, source_dir, duck):
    assert_same_rows(jobs.ingest_all_files(spark, source_dir, CLOCK), duck, report_sql("ingest_all_files"))
