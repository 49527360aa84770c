"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the one before it kept, and the folder of corpus tables. All
but the last return documents with their original columns; the last returns packed token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import jobs, line_dedup, mixing, near_dedup, packing, toxicity
from lakeshift.llm.tables import stored
from lakeshift.storage import raw_table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is in ``kept``, with their own columns."""
    kept = kept.select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, F.col("doc_id") == F.col("_kept_id"), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on all labels, finds toxic."""
    model = toxicity.fit_on(raw_table(spark, sf_dir, "documents"), raw_table(spark, sf_dir, "labels"))
    return _only(docs, toxicity.score(docs, model).where(F.col("score") < jobs.TOXIC_FROM))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated cross-site lines, and documents of which nothing else is left."""
    cleaned = line_dedup.remove_widespread_lines(docs).where("NOT emptied")
    cleaned = cleaned.select(F.col("doc_id").alias("_clean_id"), F.col("text").alias("_clean_text"))
    columns = [F.col("_clean_text").alias("text") if c == "text" else docs[c] for c in docs.columns]
    return docs.join(cleaned, F.col("doc_id") == F.col("_clean_id")).select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _only(docs, near_dedup.near_duplicates(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights; a document occurs as often as the mix takes it."""
    drawn, _ = mixing.draw_mix(stored(mixing.measured(docs), "document-sizes"))
    return mixing.shuffled(docs, drawn)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all documents: one row per piece, with its token ids and its place."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the written result of the one before it."""
    docs = raw_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
