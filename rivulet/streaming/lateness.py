"""Streaming lateness classification with the running maximum carried between batches.

Spark's own watermark only approximates the per-row rule (its late filter lags a batch)
and cannot return late rows, so the classification runs inside ``foreachBatch``: batch
``n`` is classified by the table operator seeded with the greatest event time of batches
before it, which batch ``n - 1`` stored as a one-row state table. Batches must follow
``seq`` order, which a file source with ``maxFilesPerTrigger`` gives when files are
written in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.lateness import as_timestamp, classify
from rivulet.streaming.batches import previous_batch, write_batch


def start(readings: DataFrame, out_path: str, state_path: str, checkpoint: str, size: int = 10, delay: int = 3,
          lateness: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Classify a stream of readings; batch ``n``'s rows go to ``out_path/batch=n``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = previous_batch(spark, state_path, batch_id)
        seed = prev.first()["max_ts"] if prev is not None else None
        classed = classify(batch.select("seq", "ts"), size, delay, lateness, seed=seed)
        out = classed.select("seq", as_timestamp(F.col("window_start")).alias("window_start"), "class")
        write_batch(out, out_path, batch_id)
        new_max = batch.agg(F.max("ts").alias("m")).first()["m"]
        best = max(x for x in (seed, new_max) if x is not None) if (seed is not None or new_max is not None) else None
        write_batch(spark.createDataFrame([(best,)], "max_ts long"), state_path, batch_id)

    writer = readings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
