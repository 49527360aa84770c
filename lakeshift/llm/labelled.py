"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(remainder: int, parts: int) -> Column:
    """True for the documents that no label is learnt from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == remainder


def sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int) -> DataFrame:
    """(doc_id, text, y) of up to ``per_class`` documents of each class, the same ones in every run.

    Longer texts than ``max_bytes`` and rows without a label are not learnt from, which bounds the sample
    whatever the size of the corpus.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y"))
    usable = docs.where(F.octet_length("text") <= max_bytes).select(F.col("doc_id").alias("id"))
    known = known.join(usable, F.col("doc_id") == F.col("id")).select("doc_id", "y")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    picked = reduce(DataFrame.unionByName, [known.where(F.col("y") == y).orderBy(*order).limit(per_class) for y in (0, 1)])
    picked = picked.withColumnRenamed("doc_id", "id")
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select("doc_id", "text", "y")
