"""Delivery jobs: readings to hourly text files, a message topic or a database table, and back.

These take their destinations as arguments (paths, servers, JDBC URLs); nothing here picks
a location on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.render import sensor_text
from rivulet.sinks import files, jdbc as jdbc_sink, topic as topic_sink
from rivulet.sources import jdbc as jdbc_source, text as text_source, topic as topic_source
from rivulet.sources.tables import TABLE_SCHEMAS, read_table, stream_table

# Columns of the sensor table written over JDBC.
WS_COLUMNS = ["id", "ts", "vc"]


def readings_to_hourly_files(spark: SparkSession, folder: str, out_path: str, checkpoint: str,
                             max_records_per_file: int = 100_000) -> DataFrame:
    """Stream every reading as a ``WaterSensor{...}`` line into hourly directories, then read them back.

    Runs the stream until the folder's current files are processed (``availableNow``);
    rerunning with the same checkpoint writes nothing twice.
    """
    lines = stream_table(spark, folder, "readings").select(sensor_text().alias("value"))
    query = files.write_hourly_text(lines, out_path, checkpoint, max_records_per_file)
    query.awaitTermination()
    return files.read_hourly_text(spark, out_path)


def read_text_source(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the UTF-8 text files under ``path`` (one ``value`` per line)."""
    return text_source.read_text_lines(spark, path)


def readings_as_records(readings: DataFrame) -> DataFrame:
    """``key`` (the seq as text) and ``value`` (the rendered reading) for a topic."""
    return topic_sink.as_records(readings, F.col("seq"), sensor_text())


def readings_to_message_topic(spark: SparkSession, folder: str, servers: str, topic: str,
                              checkpoint: str) -> None:
    """Stream every reading to ``topic``, keyed by seq (at-least-once; readers drop repeats by key)."""
    records = readings_as_records(stream_table(spark, folder, "readings"))
    topic_sink.stream_to_topic(records, servers, topic, checkpoint).awaitTermination()


def read_topic_values(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Every record value of ``topic`` from the earliest offset, as text."""
    return topic_source.read_topic_values(spark, servers, topic, "earliest")


def readings_to_database_table(spark: SparkSession, folder: str, url: str, table: str = "ws",
                               properties: dict | None = None) -> DataFrame:
    """Append every reading's (id, ts, vc) to ``table`` in batches of 100 with 3 retries; read it back."""
    rows = read_table(spark, folder, "readings").select(*WS_COLUMNS)
    jdbc_sink.append(rows, url, table, properties)
    return spark.read.jdbc(url, table, properties=properties or {}).select(*WS_COLUMNS)


def database_table_scan(spark: SparkSession, url: str, table: str = "sys_schedule", partitions: int = 8,
                        properties: dict | None = None) -> DataFrame:
    """The task-item table read from a database in ``partitions`` key ranges of sid."""
    raw = jdbc_source.scan_table(spark, url, table, "sid", partitions, properties)
    return jdbc_source.typed(raw, TABLE_SCHEMAS["schedules"])
