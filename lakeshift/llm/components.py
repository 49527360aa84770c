"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.tables import stored

# Edges that a task solves at a time.
LOCAL_EDGES = 1 << 20


def local_trees(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of some edges with the smallest node that they tie it to; the smallest ones are left out."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = ends[: len(a)], ends[len(a) :]
    low, last = np.arange(len(nodes)), None
    while last is None or (low != last).any():
        last = low.copy()
        least = np.minimum(last[one], last[other])
        np.minimum.at(low, last[one], least)
        np.minimum.at(low, last[other], least)
        while (low != low[low]).any():
            low = low[low]
    tied = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[tied], nodes[low[tied]]


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, count = [], 0

    def trees() -> pa.RecordBatch:
        a, b = (np.concatenate([np.empty(0, np.int64), *(part.column(side).to_numpy() for part in held)]) for side in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(side) for side in local_trees(a, b)], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= LOCAL_EDGES:
            yield trees()
            held, count = [], 0
    yield trees()


def _trees(edges: DataFrame) -> DataFrame:
    """The same components with short paths and few repeated edges, written."""
    return stored(edges.where("a != b").mapInArrow(_shortened, "a long, b long"), "trees")


def _finished(edges: DataFrame) -> bool:
    """Whether each node hangs on one node only, which hangs on none."""
    ends = edges.selectExpr("inline(array(struct(a AS node, b AS on), struct(b AS node, CAST(NULL AS long) AS on)))")
    nodes = ends.groupBy("node").agg(
        F.min("on").alias("low"), F.max("on").alias("high"), F.max(F.col("on").isNull()).alias("holds")
    )
    return nodes.where((F.col("low") < F.col("high")) | (F.col("low").isNotNull() & F.col("holds"))).count() == 0


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) of every node that has an edge to another; the root is its component's smallest node.

    Takes long columns ``a`` and ``b`` without nulls; loops and repeated edges are allowed. Each task first shortens the
    paths among its own edges. Rounds then alternate between two steps that hang a node's larger and smaller
    neighbours onto the smallest one near it, so each component shrinks to a star in few rounds. Each node's
    nearest one is written before the join, so that adaptive execution can split the neighbourhood of a hot node.
    """
    edges = _trees(stored(edges.select("a", "b"), "edges"))
    while not _finished(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "nearest")
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _trees(larger)
        lowest = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        smaller = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _trees(lowest.select("a", F.col("low").alias("b")).unionByName(smaller))
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).distinct()
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
