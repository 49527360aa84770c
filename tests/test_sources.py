"""Readers and writers: round trips through small files each test writes itself."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshift.sinks import writers


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_batched_load_writes_every_row(spark, folder):
    rows = spark.range(10).withColumn("v", F.col("id") * 2)
    loaded = writers.load_table_in_batches(spark, rows, f"{folder}/t", batch_size=3)
    assert loaded.count() == 10
    parquet_files = [f for f in os.listdir(f"{folder}/t") if f.endswith(".parquet")]
    assert len(parquet_files) >= 4
    with pytest.raises(ValueError):
        writers.load_table_in_batches(spark, rows, f"{folder}/u", batch_size=0)


def test_stack_extracts_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "v string, id int")
    assert writers.stack_extracts([a, b, a]).count() == 4
