"""Exact top-k search by inner product as a Voronoi join.

Vectors get one more component that makes all candidates equally long, which turns the largest inner product
into the nearest neighbour. Queries are grouped by their nearest pivot. Summaries of the candidates near each
pivot (the k smallest distances) bound how far any query of a group must look, and a candidate is sent only
to the groups whose bound it can meet. Each group's queries are cut into blocks and its candidates into parts;
a task of bounded size solves one part for one block exactly, and the best of all parts are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.llm.tables import stored

GROUP_QUERIES = 1000
MAX_PIVOTS = 256
PART_VECTORS = 50_000
BLOCK_QUERIES = 20_000
# Distances are compared with this much room for rounding.
SLACK = 1e-6


def whole_vectors(vectors: DataFrame, scale: float = 64.0) -> DataFrame:
    """(vec_id, v): each component times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("v"), bad.alias("bad")).where(
        "v IS NOT NULL AND NOT bad"
    ).select("vec_id", "v")


def _matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; a shorter vector is filled up with zeros."""
    out = np.zeros((len(column), width))
    for row, vector in zip(out, column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column):
        row[: len(vector)] = vector
    return out


def _distances(v: np.ndarray, lift: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of lifted vectors to pivots, which have a last component of their own."""
    both = np.column_stack([v, lift])
    square = (both**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * both @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _best(queries: pd.DataFrame, data: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """The k best candidates of one part for each query, ties to the smaller id."""
    q, ids, found = _matrix(queries["v"], width), data["vec_id"].to_numpy(), []
    order = np.argsort(ids, kind="stable")
    v, ids = _matrix(data["v"], width)[order], ids[order]
    for query, row in zip(queries["vec_id"], q):
        scores = v @ row
        scores[ids == query] = -np.inf
        if len(ids) > k:
            least = np.partition(scores, -k)[-k]
            near = np.flatnonzero(scores >= least)
        else:
            near = np.arange(len(ids))
        near = near[np.argsort(-scores[near], kind="stable")][:k]
        near = near[scores[near] > -np.inf]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": scores[near].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k largest integer inner products of every query with all other vectors.

    Takes ``vec_id`` (unique) and ``v``, an array of whole numbers whose inner products stay below 2**53; a
    vector shorter than others counts as filled up with zeros. Returns query_id, rank (from 1), vec_id and
    score; equal scores go to the smaller vec_id, and a query with fewer than k others gets them all.
    """
    vectors = stored(vectors.select("vec_id", "v", is_query.alias("is_query")), "vectors")
    length = F.aggregate("v", F.lit(0.0), lambda total, c: total + c * c)
    size = vectors.agg(
        F.max(F.size("v")).alias("width"), F.max(length).alias("square"), F.count_if("is_query").alias("queries"),
        F.count("*").alias("all"),
    ).first()
    width, top, count = size["width"] or 1, size["square"] or 0.0, size["queries"]
    groups = min(MAX_PIVOTS, -(-count // GROUP_QUERIES))
    drawn = vectors.where("is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(groups).toPandas()
    pivots = np.column_stack([_matrix(drawn["v"], width), np.zeros(len(drawn))])

    def lifted(v: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(top - (v**2).sum(axis=1), 0))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each task's queries' largest and candidates' k + 1 smallest distances to each pivot."""
        reach, near, asked = np.zeros(len(pivots)), np.full((len(pivots), k + 1), np.inf), np.zeros(len(pivots), np.int64)
        for batch in batches:
            v, asks = _matrix(batch.column("v"), width), batch.column("is_query").to_numpy(zero_copy_only=False)
            if asks.any():
                own = _distances(v[asks], np.zeros(asks.sum()), pivots)
                np.maximum.at(reach, own.argmin(axis=1), own.min(axis=1))
                asked += np.bincount(own.argmin(axis=1), minlength=len(pivots))
            both = np.concatenate([near, _distances(v, lifted(v), pivots).T], axis=1)
            near = np.partition(both, k, axis=1)[:, : k + 1]
        columns = [
            pa.array(range(len(pivots)), pa.int32()), pa.array(reach), pa.array(list(near), pa.list_(pa.float64())), pa.array(asked)
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["pivot", "reach", "near", "asked"])

    summary = vectors.mapInArrow(summarise, "pivot int, reach double, near array<double>, asked long").groupBy("pivot").agg(
        F.max("reach").alias("reach"), F.sum("asked").alias("asked"),
        F.slice(F.array_sort(F.flatten(F.collect_list(F.slice("near", 1, k + 1)))), k + 1, 1)[0].alias("far"),
    ).orderBy("pivot").toPandas()
    reach = summary["reach"].to_numpy()
    # A query lies within reach of its pivot, so k others lie within far + reach of it, and within
    # far + 2 * reach of the pivot lie all that can be nearer.
    bound = summary["far"].to_numpy() + 2 * reach
    bound += SLACK * (1 + bound)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"), width)
            row, group = np.nonzero(_distances(v, lifted(v), pivots) <= bound)
            taken = batch.select(["vec_id", "v"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(group, pa.int32())], names=["vec_id", "v", "pivot"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"), width)
            group = _distances(v, np.zeros(len(v)), pivots).argmin(axis=1) if len(v) else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "v"]).columns, pa.array(group, pa.int32())], names=["vec_id", "v", "pivot"])

    schema, parts = "vec_id long, v array<long>, pivot int", max(1, -(-size["all"] // PART_VECTORS))
    if not len(pivots):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    blocks = F.array(*(F.lit(max(1, -(-int(n) // BLOCK_QUERIES))) for n in summary["asked"]))[F.col("pivot")].cast("long")
    data = vectors.mapInArrow(replicate, schema).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    data = data.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    asked = vectors.where("is_query").mapInArrow(assign, schema).withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    keys = "pivot", "part", "block"
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(
        lambda queries, own: _best(queries, own, width, k), "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
