"""Generated inputs: numbered text records and synthetic sensor readings.

Both are ``spark.range`` jobs, so the rows are produced in parallel by every task. As a
stream, the ``rate`` source supplies the index at a chosen rate; the caller stops the
query once ``n`` rows are through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def wrap_int32(c: Column) -> Column:
    """The low 32 bits of a bigint as a signed int, as a Java narrowing cast does."""
    return (F.pmod(c + F.lit(1 << 31), F.lit(1 << 32)) - F.lit(1 << 31)).cast("int")


def _numbered(index: DataFrame) -> DataFrame:
    return index.select(F.col("value").alias("i"), F.concat(F.lit("Number: "), F.col("value").cast("string")).alias("value"))


def _sensors(index: DataFrame) -> DataFrame:
    i = F.col("value")
    return index.select(F.concat(F.lit("sensor_"), i.cast("string")).alias("id"), i.alias("ts"),
                        wrap_int32(i * i).alias("vc"))


def number_sequence(spark: SparkSession, n: int) -> DataFrame:
    """``i, value``: ``Number: i`` for ``i`` from 0 to n - 1."""
    return _numbered(spark.range(n).withColumnRenamed("id", "value"))


def sensor_sequence(spark: SparkSession, n: int) -> DataFrame:
    """``id, ts, vc`` = (``sensor_i``, i, i*i wrapped to 32 bits) for ``i`` from 0 to n - 1."""
    return _sensors(spark.range(n).withColumnRenamed("id", "value"))


def number_stream(spark: SparkSession, n: int, rows_per_second: float = 1.0) -> DataFrame:
    """The numbered records as a stream from the ``rate`` source, limited to indexes below ``n``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", max(1, int(rows_per_second))).load()
    return _numbered(rate.filter(F.col("value") < n))


def sensor_stream(spark: SparkSession, n: int, rows_per_second: float = 1.0) -> DataFrame:
    """The synthetic readings as a stream from the ``rate`` source."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", max(1, int(rows_per_second))).load()
    return _sensors(rate.filter(F.col("value") < n))
