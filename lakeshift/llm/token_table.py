"""Token ids of a corpus as a Parquet table that can be read in part.

One row holds a document: its ids as a list column, their number, and where they start among the ids of its file.
Files follow each other in the order of doc_id. Ids repeat much and are written through a dictionary of bit-packed
places; the other columns grow steadily and are written as differences. Row groups are small enough to be one
task's work, and the page index lets a reader of some documents skip the pages of all others. A reader of lengths
and places opens no page of ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.wordhash import slices
from lakeshift.llm.wordtokens import word_tokens

END_OF_DOCUMENT = 2
FILE_TEXT_BYTES = 1 << 28
ROW_GROUP_BYTES = 1 << 26
PAGE_BYTES = 1 << 18
SCHEMA = "doc_id long, file int, file_start long, n_tokens long, ids array<int>"
LAYOUT = {
    "parquet.writer.version": "v2",  # integers without a dictionary are then written as differences
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.size": PAGE_BYTES,
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
}


def write_tokens(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Write the ids of all whole texts, with id 2 at the end of each, in ascending order of doc_id.

    Takes ``doc_id`` and ``text`` (null: empty) and a vocabulary file that every executor can open. An empty table
    gives a table without rows. Rows that repeat a doc_id are all written, one after another.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, file, total = word_tokens(tokenizer), TaskContext.get().partitionId(), 0
        for part in (p for batch in batches for p in slices(batch, "text")):
            found = [words.ids(text or b"") + end for text in part.column("text").cast(pa.binary()).to_pylist()]
            limits = np.cumsum([0, *(len(ids) // 4 for ids in found)])
            ids = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            columns = [part.column("doc_id"), pa.array(np.full(len(found), file, np.int32)), pa.array(total + limits[:-1]), pa.array(np.diff(limits)), ids]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "file", "file_start", "n_tokens", "ids"])
            total += int(limits[-1])

    docs = docs.select("doc_id", "text")
    files = max(1, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_TEXT_BYTES))
    ordered = docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """(doc_id, start, n_tokens) of all documents; ``start`` counts from the first id of the corpus.

    No ids are read unless ``columns`` names ``ids``. A filter on doc_id then reads only the pages that it needs.
    """
    rows = spark.read.schema(SCHEMA).parquet(folder)
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    places = rows.join(F.broadcast(files), "file")  # two numbers for each file of FILE_TEXT_BYTES
    return places.select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", *columns)


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            limits, flat = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<i4", copy=False)
            sums = pa.array([zlib.crc32(flat[a:b]) for a, b in zip(limits, limits[1:])], pa.int64())
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", sums)

    others = [c for c in tokens.columns if c != "ids"]
    return tokens.select(*others, "ids").mapInArrow(run, tokens.select(*others).schema.add("ids_crc32", "long"))
