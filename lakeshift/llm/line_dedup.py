"""Removal of lines that many sites share.

Lines are compared by two 64-bit hashes. HyperLogLog sketches of the sites that carry a line are merged
by aggregation; lines whose estimate lies near the threshold get an exact count. Of a widespread line, the
first occurrence stays and all others go, so no passage is lost from the corpus. Short lines can be alike by
chance, so they need more sites than long ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.tables import stored

MIN_SITES = 5
# Lines of so many words do not repeat by chance; two sites are enough for them.
LONG_WORDS = 50
SKETCH_BITS = 12
# Three standard errors of a sketch with 2**12 registers.
NEAR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, site, pos, h1, h2, long) of each line that is not blank."""
    lines = docs.select("doc_id", "site", F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
    line = F.trim(F.regexp_replace("raw", r"[\t-\r ]+", " "))
    long = (F.length("line") >= 2 * LONG_WORDS - 1) & F.col("line").rlike(f"^(?:[^ ]++ ){{{LONG_WORDS - 1}}}")
    return lines.select("doc_id", "site", "pos", line.alias("line")).where("line != ''").select(
        "doc_id", "site", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), long.alias("long")
    )


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites, long ones on two: h1, h2 and the place of the first occurrence."""
    lines = _line_rows(docs)
    spread = lines.groupBy("h1", "h2").agg(
        # A sketch passes over empty texts; a letter in front makes a site without a name count.
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("s"), "site"), SKETCH_BITS)).alias("sites"),
        F.count("*").alias("seen"),
        F.min(F.struct("doc_id", "pos")).alias("first"),
        (F.first("long") & (F.min("site") < F.max("site"))).alias("long_shared"),
    )
    spread = spread.withColumn("long_shared", F.coalesce("long_shared", F.lit(False)))
    likely = (F.col("seen") >= min_sites) & (F.col("sites") >= min_sites * (1 - NEAR))
    spread = stored(spread.where(F.col("long_shared") | likely), "line-spread")
    near = ~F.col("long_shared") & (F.col("sites") <= min_sites * (1 + NEAR))
    exact = (
        lines.join(spread.where(near).select("h1", "h2"), ["h1", "h2"])
        .select("h1", "h2", "site").distinct()
        .groupBy("h1", "h2").agg(F.count("site").alias("n"))
        .where(F.col("n") >= min_sites)
    )
    sure = spread.where(~near).select("h1", "h2", "first")
    return stored(sure.unionByName(spread.join(exact, ["h1", "h2"]).select("h1", "h2", "first")), "widespread-lines")


def remove_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Remove repeated occurrences of lines that at least ``min_sites`` sites carry; two for lines of 50 words or more.

    Takes ``doc_id`` (unique), ``text`` and the site's column. Returns doc_id, text, lines_removed and
    emptied, one row per document. ``emptied`` marks documents of which nothing but blank lines is left.
    White space at the ends of a line and its amount inside do not count. Blank lines stay, null texts
    stay null, and a null site counts as no site.
    """
    docs = docs.select("doc_id", "text", F.col(site).alias("site"))
    first = F.struct("doc_id", "pos") == F.col("first")
    gone = (
        _line_rows(docs).join(widespread_lines(docs, min_sites), ["h1", "h2"])
        .where(~first).groupBy("doc_id").agg(F.collect_set("pos").alias("gone"))
    )
    # The split text is a column of its own, so that picking a line does not split it again.
    lines = docs.select("doc_id", "text").join(gone, "doc_id", "left").withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    shorter = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    cleaned = lines.select(
        "doc_id",
        F.when(F.col("lines").isNull(), F.col("text")).otherwise(shorter).alias("text"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("gone")).alias("lines_removed"),
    )
    return cleaned.withColumn(
        "emptied", (F.col("lines_removed") > 0) & ~F.col("text").rlike(r"[^\t-\r ]")
    )
