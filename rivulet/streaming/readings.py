"""Streams of readings: validation per micro-batch, and a table of every sensor's latest level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.readings import clean_readings, latest_levels, with_reject_reason
from rivulet.streaming.batches import write_batch
from rivulet.streaming.bucketed import BucketedTable


def start_clean(readings: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write ``out_path/kept/batch=n`` and ``out_path/rejects/batch=n`` for every micro-batch.

    The batch is validated once and persisted while its two outputs are written; a batch
    repeated after a stop writes new committed attempts and never rewrites earlier files.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = with_reject_reason(batch).persist()
        try:
            kept = tagged.filter(F.col("reason").isNull()).select(
                "seq", F.col("clean_id").alias("id"), "ts", "vc", "gateway_id", "arrival")
            rejects = tagged.filter(F.col("reason").isNotNull()).select("seq", "reason", "id", "ts", "vc",
                                                                        "gateway_id", "arrival")
            write_batch(kept, f"{out_path}/kept", batch_id)
            write_batch(rejects, f"{out_path}/rejects", batch_id)
        finally:
            tagged.unpersist()

    writer = readings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_latest_levels(readings: DataFrame, levels: BucketedTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``levels`` (key ``id``) at the latest healthy level of every sensor.

    A reading that arrives late never replaces a newer one, and a batch that is taken in
    twice changes nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_levels(clean_readings(batch)[0])
        levels.merge(batch_id, fresh, lambda old, new: latest_levels(old.unionByName(new)), fresh.schema)

    writer = readings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
