"""Result drops ingested as a stream.

Drops land as files in a folder partitioned by ``file_date``. A file stream
picks up all that has landed, and each batch is
upserted into processed results exactly as the batch ingestion does it.
Progress lives in the checkpoint folder: after a stop, a restart resumes
after the last committed batch. A batch that failed midway is replayed
whole, which is safe because upserting a drop twice leaves the table as
after once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeshift.plans import racing
from lakeshift.storage import Layers


def apply_batch(
    spark: SparkSession, batch: DataFrame, landing: str, layers: Layers, clock: datetime | None = None
) -> None:
    """Upsert every drop present in one micro-batch, all at once.

    Each drop is read whole from its landing folder, so a drop whose files
    straddle two micro-batches is still deduplicated as one drop (and simply
    applied again, with the same result, by the later batch).
    """
    dates = sorted(row[0] for row in batch.select("file_date").distinct().collect() if row[0] is not None)
    landed = spark.read.schema(racing.RESULTS_SCHEMA).parquet(landing)
    racing.upsert_results_drop(spark, landed, layers, dates, clock=clock)


def start(
    spark: SparkSession,
    landing: str,
    layers: Layers,
    checkpoint: str,
    files_per_batch: int | None = None,
    clock: datetime | None = None,
) -> StreamingQuery:
    """Start the ingestion stream; it processes what has landed, then stops."""
    reader = spark.readStream.schema(racing.RESULTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    drops = reader.parquet(landing)
    return (
        drops.writeStream.foreachBatch(lambda batch, _epoch: apply_batch(spark, batch, landing, layers, clock))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_until_caught_up(spark: SparkSession, landing: str, layers: Layers, checkpoint: str, clock: datetime | None = None) -> None:
    query = start(spark, landing, layers, checkpoint, clock=clock)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
