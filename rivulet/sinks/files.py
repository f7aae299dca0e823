"""Text lines into one directory per hour of writing, committed exactly once per batch.

Spark's file sink writes each micro-batch's files and then records them in the query's
``_spark_metadata`` log; readers that go through that log see only committed files, and a
restarted query re-runs an uncommitted batch into the same log entry, so no line is lost
or repeated. Directory names are ``bucket=<yyyy-MM-dd HH>`` and file names are Spark's;
``maxRecordsPerFile`` rolls files by a record cap in place of size and idle-time rolling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Directory name format: the hour of writing, in the session time zone.
BUCKET_FORMAT = "yyyy-MM-dd HH"


def with_hour_bucket(lines: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``bucket``: the hour of ``clock`` (default: the time of writing)."""
    clock = F.current_timestamp() if clock is None else clock
    return lines.select(F.date_format(clock, BUCKET_FORMAT).alias("bucket"), "value")


def write_hourly_text(lines: DataFrame, path: str, checkpoint: str, max_records_per_file: int = 100_000,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start a stream writing ``value`` lines under ``path/bucket=<hour>/``.

    ``lines`` is a streaming DataFrame with a string ``value``; ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: process what is available, then stop).
    """
    writer = (with_hour_bucket(lines).writeStream.format("text").partitionBy("bucket")
              .option("checkpointLocation", checkpoint).option("maxRecordsPerFile", max_records_per_file)
              .outputMode("append"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def read_hourly_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back committed lines with their ``bucket`` directory as a string."""
    back = spark.read.schema("value string, bucket string").option("lineSep", "\n").text(path)
    return back.select("bucket", "value")


def write_routes(routed: DataFrame, path: str, route: str = "route") -> None:
    """Write each route of a routed DataFrame to its own directory ``path/route=<name>``.

    One pass over the input: the writer partitions by the route column.
    """
    routed.write.mode("errorifexists").partitionBy(route).parquet(path)
