"""Web archives (WARC) of pages and one globally ordered index over them.

Archives are written by Spark's text writer: a record ends with the two line breaks that the writer
puts between rows. Reading an archive back yields a run of captures in local order. The index merges
all runs: Spark deals the captures out by ranges of URL key, time and page, and each range merges its
parts of the runs through a loser tree. A much-captured URL is spread over several ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.tables import stored

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 16 << 20
# An archive is read as a whole; these keep it near 256 MB at most where large pages stand together.
MAX_ARCHIVE_BYTES = 256 << 20
LONG_PAYLOAD = 256 << 10
RANGE_CAPTURES = 200_000
BREAK = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, record_offset long, record_bytes long"
)


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _uri(url: Column) -> Column:
    """A URL as a header value: white space that would end the header is percent-encoded."""
    url = F.coalesce(url, F.lit(""))
    for char, code in ((" ", "%20"), ("\t", "%09"), ("\n", "%0A"), ("\r", "%0D")):
        url = F.replace(url, F.lit(char), F.lit(code))
    return url


def write_archives(pages: DataFrame, folder: str, captured_at: Column) -> None:
    """Write one WARC record per page into archives of about 16 MB under ``folder``.

    Takes ``page_id``, ``url`` and ``html`` (null: an empty payload). Among equal payloads of at
    least 100 bytes the smallest page_id is written as a response and the others as revisits that
    name it; all smaller payloads are responses. Long payloads get archives of their own with fewer records.
    """
    pages = pages.select(
        "page_id", _uri(F.col("url")).alias("uri"), F.coalesce("html", F.lit("")).alias("payload"),
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    ).withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload"))
    repeated = stored(
        pages.where(F.col("bytes") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first_id"),
        "repeated-payloads",
    )
    size = pages.agg(F.count("*"), F.sum("bytes"), F.max("bytes")).first()
    usual = min(ARCHIVE_BYTES * size[0] // max(size[1] or 0, 1), MAX_ARCHIVE_BYTES // LONG_PAYLOAD)
    is_long = F.col("bytes") > LONG_PAYLOAD
    kinds = [("pages", ~is_long, usual)]
    if (size[2] or 0) > LONG_PAYLOAD:
        kinds.append(("long-pages", is_long, MAX_ARCHIVE_BYTES // size[2]))
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("page_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(BREAK)
    )
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(
            revisit,
            F.concat(
                _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id"), F.lit(">"))),
                _header("WARC-Profile", F.lit(REVISIT_PROFILE)),
            ),
        ).otherwise(""),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit("\r\n"),
        F.col("http"),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    for name, rows, per_archive in kinds:
        records = pages.where(rows).join(repeated, "digest", "left").withColumn("http", http).select(record.alias("value"))
        records.write.option("lineSep", BREAK).option("maxRecordsPerFile", max(1, per_archive)).text(f"{folder}/{name}")


def url_key(uri: str) -> str:
    """Sort key of a URL: the host's labels from the top domain down, then path and query."""
    rest = uri.partition("://")[2] or uri
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:].partition("#")[0]


def _page(urn: bytes | None) -> int | None:
    return int(urn[10:-1]) if urn else None


def captures(archive: str, data: bytes) -> Iterator[tuple]:
    """The captures of one archive; a payload that does not match its digest raises ValueError."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(b": ", 1) for line in data[at:head].split(b"\r\n")[1:])
        end = head + 4 + int(fields[b"Content-Length"])
        body = data.index(b"\r\n\r\n", head + 4) + 4
        kind, digest = fields[b"WARC-Type"].decode(), fields[b"WARC-Payload-Digest"].decode()[7:]
        if kind == "revisit":
            size = int(data[head + 4 : body].rpartition(b"Content-Length: ")[2])
        else:
            size = end - body
            if hashlib.sha256(memoryview(data)[body:end]).hexdigest() != digest:
                raise ValueError(f"{archive}: the payload at {at} does not match its digest")
        yield (
            url_key(fields[b"WARC-Target-URI"].decode()), fields[b"WARC-Date"].decode(), _page(fields[b"WARC-Record-ID"]),
            kind, _page(fields.get(b"WARC-Refers-To")), size, digest, archive, at, end - at,
        )
        at = end + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives back as captures; those of one archive are a run in local order."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kind = to_arrow_schema(StructType.fromDDL(CAPTURE))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column(0), batch.column(1)):
                rows = sorted(captures(path.as_py(), data.as_py()), key=lambda row: row[:3])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kind.types)], schema=kind)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).where("length > 0").select("path", "content")
    return files.mapInArrow(runs, CAPTURE)


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, the root the winner."""

    def __init__(self, runs: list[list]):
        self.runs = runs
        self.at = [0] * len(runs)
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        if self.at[a] == len(self.runs[a]):
            return False
        return self.at[b] == len(self.runs[b]) or self.runs[a][self.at[a]] < self.runs[b][self.at[b]]

    def _play(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            rival = self.losers[node]
            if rival < 0:  # while the tree fills, the first to come waits for its rival
                self.losers[node] = winner
                return
            if self._before(rival, winner):
                self.losers[node], winner = winner, rival
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.runs:
            run = self.losers[0]
            if self.at[run] == len(self.runs[run]):
                return
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            self._play(run)


def merge_index(runs: DataFrame) -> DataFrame:
    """Merge sorted runs of captures into one index in order of URL key, time and page.

    Adds ``index_range`` and ``index_position``: read in their order, the captures of a URL stand
    together as its history, oldest first. Captures of equal keys keep any order among themselves.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found).combine_chunks()
        keys = zip(*(table.column(c).to_pylist() for c in ("url_key", "captured_at", "page_id")), range(table.num_rows))
        # The shuffle hands runs over whole or in pieces, each still in its local order.
        parts: list[list] = []
        last = None
        for archive, key in zip(table.column("archive").to_pylist(), keys):
            if last is None or archive != last[0] or key < last[1]:
                parts.append([])
            parts[-1].append(key)
            last = archive, key
        order = [key[3] for key in LoserTree(parts)]
        number = TaskContext.get().partitionId()
        merged = table.take(pa.array(order, pa.int64()))
        merged = merged.append_column("index_range", pa.array([number] * len(order), pa.int32()))
        yield from merged.append_column("index_position", pa.array(range(len(order)), pa.int64())).to_batches(10_000)

    runs = stored(runs, "capture-runs")
    ranges = max(1, -(-runs.count() // RANGE_CAPTURES))
    dealt = runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
    return dealt.mapInArrow(merge, f"{CAPTURE}, index_range int, index_position long")
