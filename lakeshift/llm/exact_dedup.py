"""Exact duplicates of whole texts.

Texts are grouped by a 128-bit hash together with their bytes, so two texts that share a hash but
differ stay apart. Copies meet already inside each map task, and one row per distinct text and task
is shuffled, however large a group of copies is. Documents then find their group by hash alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only runs that a single space would change; a lone space is left as it is.
_SPACES = r"[\t-\r][\t-\r ]*| [\t-\r ]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents of equal normalised text and keep the smallest id of each group.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    doc_id, keep_id, group_size, kept and text_sha256. Null and empty texts form one group. A row
    repeated whole counts in group_size, and each of its copies is returned.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    groups = (
        texts.groupBy(F.unhex(F.md5("body")).alias("hash"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.unhex(F.sha2("body", 256)).alias("sha"), "keep_id", "group_size")
    )
    members = texts.select(
        "doc_id", F.unhex(F.md5("body")).alias("hash"), F.unhex(F.sha2("body", 256)).alias("sha")
    )
    return members.join(groups, ["hash", "sha"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
