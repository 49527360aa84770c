"""Each operator bound to a folder of corpus tables.

A job takes the session and the folder that holds ``documents.parquet``, ``pages.parquet``,
``embeddings.parquet`` and ``labels.parquet``, reads whole tables, and returns one row per document,
page or piece, with digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import (
    exact_dedup, filter_audit, line_dedup, mixing, near_dedup, packing, quality, source_audit, token_table, toxicity,
    url_templates, vector_search, web_archive,
)
from lakeshift.llm.labelled import held_out
from lakeshift.llm.tables import stored
from lakeshift.storage import new_run_folder, raw_table

URL_RULES = [
    url_templates.Rule("allow", "org", "/"),
    url_templates.Rule("block", "example.org", "/es/"),
    url_templates.Rule("block", "example.org", "/en/1"),
    url_templates.Rule("allow", "com", "/fr/"),
    url_templates.Rule("block", "com", "/de/"),
]
VOCABULARY = "word_bpe_49k.json"
FIRST_CAPTURE = "2024-01-01 00:00:00"
TOXIC_FROM = 0.3
GOOD_FROM = 0.5
NEAR_PERCENT = 85


def _vocabulary(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and merge their captures into one index.

    Pages carry no time of capture; one second per page id stands for it.
    """
    folder = new_run_folder(spark, "web-archives")
    seconds = F.lit(FIRST_CAPTURE).cast("timestamp") + F.make_dt_interval(secs=F.col("page_id"))
    web_archive.write_archives(raw_table(spark, source_dir, "pages"), folder, seconds)
    index = web_archive.merge_index(web_archive.read_archives(spark, folder))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at",
        "index_range", "index_position",
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays."""
    return exact_dedup.exact_duplicates(raw_table(spark, source_dir, "documents"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's URL judged by URL_RULES and by path templates."""
    return url_templates.judge_urls(raw_table(spark, source_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes from it."""
    sizes = stored(mixing.measured(raw_table(spark, source_dir, "documents")), "document-sizes")
    drawn, sources = mixing.draw_mix(sizes)
    times = drawn.groupBy("doc_id").agg(F.count("*").alias("times"))
    return (
        sizes.alias("d").join(F.broadcast(sources).alias("s"), F.expr("d.source <=> s.source"))
        .select("doc_id", "size", "source_size", "target").join(times, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"))
    )


def cleaned_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its repeated cross-site lines."""
    return line_dedup.remove_widespread_lines(raw_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4096 tokens."""
    pieces = packing.token_pieces(raw_table(spark, source_dir, "documents"), _vocabulary(vocabulary_dir))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the component of near copies that it belongs to."""
    return near_dedup.near_duplicates(raw_table(spark, source_dir, "documents"), NEAR_PERCENT)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = vector_search.whole_vectors(raw_table(spark, source_dir, "embeddings"))
    return vector_search.top_k(vectors, F.pmod("vec_id", F.lit(20)) == 0)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's chance of good quality; a third of the labels is held out from training."""
    docs, labels, out = raw_table(spark, source_dir, "documents"), raw_table(spark, source_dir, "labels"), held_out(1, 3)
    scores = quality.score(docs, quality.fit_on(docs, labels.where(~out)))
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's chance of toxicity; a quarter of the labels is held out from training."""
    docs, labels, out = raw_table(spark, source_dir, "documents"), raw_table(spark, source_dir, "labels"), held_out(2, 4)
    scores = toxicity.score(docs, toxicity.fit_on(docs, labels.where(~out)))
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def stored_tokens(spark: SparkSession, source_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to one ordered table and read their places and checksums back from it."""
    folder = new_run_folder(spark, "tokens")
    token_table.write_tokens(raw_table(spark, source_dir, "documents"), folder, _vocabulary(vocabulary_dir))
    return token_table.with_checksums(token_table.read_tokens(spark, folder, "ids"))


def filter_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    return filter_audit.audit_filters(raw_table(spark, source_dir, "documents"), raw_table(spark, source_dir, "labels"))


def source_divergences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the words of each source differ from those of the language's other sources, and which stand out."""
    return source_audit.divergences(raw_table(spark, source_dir, "documents"))
