"""Append rows to a database table over JDBC in batches, retrying failed batches.

Each task inserts its rows with batched statements of ``batch_size`` rows. A failed
task is retried by Spark up to ``spark.task.maxFailures`` times, and :func:`append` retries
a whole failed write ``retries`` times. Plain inserts are at least once when a retry
follows a partial write, as with any non-transactional sink.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Defaults from the sensor sink: batches of 100 rows, every 3 seconds, 3 retries.
BATCH_SIZE = 100
FLUSH_SECONDS = 3
RETRIES = 3


def append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = BATCH_SIZE,
           retries: int = RETRIES, column_types: str | None = None, backoff_seconds: float = 1.0) -> None:
    """Insert every row of ``df`` into ``table``, retrying the whole write on failure."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for attempt in range(retries + 1):
        try:
            writer.jdbc(url, table, properties=props)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_seconds * (attempt + 1))


def stream_append(df: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None,
                  batch_size: int = BATCH_SIZE, retries: int = RETRIES, flush_seconds: int = FLUSH_SECONDS) -> StreamingQuery:
    """Stream rows into ``table``: one JDBC append per micro-batch, every ``flush_seconds``.

    The checkpoint records which micro-batches completed, so each is written once unless a
    batch fails after a partial insert and is run again.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append(batch, url, table, properties, batch_size, retries)

    return (df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{int(flush_seconds)} seconds").start())
