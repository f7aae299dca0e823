"""Arrival-time windows on a live stream, each reported once when it is over.

Spark closes a window when a later reading moves the watermark past its end, so the last
windows of a stream would stay open for good. The stream therefore has a second input, a
clock: a folder of ticks, each of which says that no reading will arrive before its time any
more. :func:`end_input` writes the last tick, and the next run of the query closes what is left.

Open windows live in Spark's state store and finished ones in a file sink, both under the
query's checkpoint: a restart neither loses nor repeats a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.windows import window_reduce

TICKS = "arrival timestamp"
END_OF_TIME = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def tick(spark: SparkSession, clock: str, time: dt.datetime) -> None:
    """Tell the queries that watch ``clock`` that every reading up to ``time`` has arrived."""
    spark.createDataFrame([(time,)], TICKS).write.mode("append").parquet(clock)


def end_input(spark: SparkSession, clock: str) -> None:
    """Tell them that no reading follows. Later ones count as late and are dropped."""
    tick(spark, clock, END_OF_TIME)


def open_clock(spark: SparkSession, clock: str) -> None:
    """Prepare the folder ``clock``; a clock that is running already goes on."""
    spark.createDataFrame([], TICKS).write.mode("append").parquet(clock)


def start(readings: DataFrame, clock: str, out_path: str, checkpoint: str, size: int = 10, disorder: str = "0 seconds",
          trigger: dict | None = None) -> StreamingQuery:
    """Write ``window_start, window_end, id, last_arrival, vc, row_count`` to ``out_path``, a row per finished window.

    ``disorder`` is how far readings may lag behind the latest one, by arrival time, between
    two batches of the stream. Read the result with :func:`finished`.
    """
    spark = readings.sparkSession
    ticks = spark.readStream.schema(TICKS).parquet(clock)
    timed = readings.unionByName(ticks, allowMissingColumns=True).withWatermark("arrival", disorder)
    # A tick opens a window of its own, which the watermark that it sets never passes.
    writer = window_reduce(timed, size).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(out_path)


def finished(spark: SparkSession, out_path: str) -> DataFrame:
    """The windows reported so far."""
    return spark.read.parquet(out_path)
