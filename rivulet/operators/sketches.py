"""Approximate aggregates: distinct counts and quantiles with stated error bounds.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna style summaries), so Spark
builds one per task and merges them after the shuffle: a hot sensor costs one sketch per
task, never its raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import day_of_epoch_seconds, hour_of_epoch_seconds

# HyperLogLog++ relative standard deviation; 1% keeps every estimate within 5% of the
# exact count with overwhelming probability (5 standard deviations).
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / accuracy (0.01% of the rows).
QUANTILE_ACCURACY = 10000


def distinct_per_hour(df: DataFrame, key: str = "id", ts: str = "ts", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct ``key`` values per UTC hour of ``ts``."""
    base = df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    return (base.groupBy(hour_of_epoch_seconds(ts).alias("hour"))
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("sensors")))


def daily_quantiles(df: DataFrame, key: str = "id", ts: str = "ts", value: str = "vc",
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key and UTC day: row count and approximate median and 95th percentile."""
    base = df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col(value).isNotNull())
    agg = base.groupBy(key, day_of_epoch_seconds(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [0.5, 0.95], accuracy).alias("q"))
    return agg.select(key, "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
