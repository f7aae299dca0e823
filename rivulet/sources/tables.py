"""Parquet input tables, read with fixed schemas.

Schemas are declared, never inferred, so that a batch read and a stream read of the same
folder agree, and so that a missing column fails at once instead of yielding nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("gateway_id", T.IntegerType()),
        T.StructField("arrival", T.TimestampType()),
    ]),
    "adjustments": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("v", T.IntegerType()),
        T.StructField("arrival", T.TimestampType()),
    ]),
    "gateways": T.StructType([
        T.StructField("gateway_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("installed", T.TimestampType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "accounts": T.StructType([
        T.StructField("uid", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("user_pwd", T.StringType()),
    ]),
    "schedules": T.StructType([
        T.StructField("sid", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("completed", T.IntegerType()),
    ]),
    "schedule_changes": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("sid", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("completed", T.IntegerType()),
        T.StructField("changed_at", T.TimestampType()),
    ]),
    "requests": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("username_param", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of arriving parquet files.

    The table is one file or a directory of part files. Either is watched by a pattern, since
    a stream accepts the plain path of a directory only.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}[.]parquet")
