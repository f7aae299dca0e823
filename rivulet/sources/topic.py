"""Message topics (Kafka protocol): read one topic's values as strings.

Needs the ``spark-sql-kafka`` connector on the classpath; without it Spark raises
"Failed to find data source: kafka" when the query starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_options(servers: str, topic: str, starting: str = "earliest", extra: dict | None = None) -> dict:
    """Reader options for one topic from ``starting`` offsets ("earliest" or "latest")."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}
    opts.update(extra or {})
    return opts


def record_values(records: DataFrame) -> DataFrame:
    """Each record's value decoded as UTF-8 text; keys, headers and offsets are dropped."""
    return records.select(F.col("value").cast("string").alias("value"))


def record_keys_values(records: DataFrame) -> DataFrame:
    """Each record's key and value as UTF-8 text."""
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def read_topic_values(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                      extra: dict | None = None) -> DataFrame:
    """The values of every record of ``topic`` from ``starting`` offsets, as a batch."""
    opts = topic_options(servers, topic, starting, extra)
    if starting == "earliest":
        opts["endingOffsets"] = "latest"
    return record_values(spark.read.format("kafka").options(**opts).load())


def stream_topic_values(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                        extra: dict | None = None) -> DataFrame:
    """The values of ``topic`` as a stream; the checkpoint keeps the offsets read so far."""
    return record_values(spark.readStream.format("kafka").options(**topic_options(servers, topic, starting, extra)).load())


def dedupe_by_key(records: DataFrame) -> DataFrame:
    """One record per key: what a reader of an at-least-once topic keeps."""
    return record_keys_values(records).dropDuplicates(["key"])
