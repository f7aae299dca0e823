"""Tumbling windows over all rows, on arrival (processing) time or on event time.

Windows are half-open ``[start, start + size)``, aligned to the epoch and never emitted
empty. Aggregates are built-in functions, so Spark computes them partially per task and
merges after one shuffle by window; only :func:`window_contents` keeps whole windows,
because handing over every element is its purpose.

On a stream, give the arrival column a watermark first: a window is emitted once it has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.render import sensor_text, window_line
from rivulet.functions.text import utc_text
from rivulet.operators.lateness import as_timestamp, window_start_of


def _arrival_window(df: DataFrame, arrival: str, size: int) -> DataFrame:
    return df.withColumn("__w", F.window(arrival, f"{int(size)} seconds"))


def _bounds():
    return [F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end")]


def window_reduce(df: DataFrame, size: int = 10, arrival: str = "arrival") -> DataFrame:
    """Fold each arrival window to one reading: first id (lowest seq), latest arrival, summed vc."""
    w = _arrival_window(df, arrival, size)
    agg = w.groupBy("__w").agg(
        F.min(F.struct("seq", "id")).alias("first"),
        F.max(arrival).alias("last_arrival"),
        F.sum(F.col("vc").cast("long")).alias("vc"),
        F.count(F.lit(1)).alias("row_count"))
    return agg.select(*_bounds(), F.col("first.id").alias("id"), "last_arrival", "vc", "row_count")


def window_sum_text(df: DataFrame, size: int = 10, arrival: str = "arrival") -> DataFrame:
    """Incremental sum of vc per arrival window, reported as decimal text ('0' if all null)."""
    w = _arrival_window(df, arrival, size)
    agg = w.groupBy("__w").agg(F.sum(F.col("vc").cast("long")).alias("s"))
    return agg.select(*_bounds(), F.coalesce(F.col("s"), F.lit(0)).cast("string").alias("vc_sum"))


def window_contents(df: DataFrame, size: int = 10, arrival: str = "arrival") -> DataFrame:
    """Each arrival window whole: bounds, row count and every reading in seq order.

    Memory per window is bounded by the arrival rate times the window size; this is the
    operator for a user function that needs all elements, not for plain aggregates.
    """
    w = _arrival_window(df, arrival, size)
    agg = w.groupBy("__w").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_list(F.struct("seq", "id", "ts", "vc"))).alias("rows"))
    return agg.select(*_bounds(), "row_count", "rows")


def window_aggregate_report(df: DataFrame, size: int = 10, arrival: str = "arrival") -> DataFrame:
    """Incremental aggregate per arrival window, finished with the window's bounds as a line."""
    w = _arrival_window(df, arrival, size)
    agg = w.groupBy("__w").agg(F.count(F.lit(1)).alias("row_count"),
                               F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    line = F.concat(F.lit("window ["), utc_text(F.col("__w.start")), F.lit(", "), utc_text(F.col("__w.end")),
                    F.lit(") count "), F.col("row_count").cast("string"), F.lit(" sum "),
                    F.coalesce(F.col("vc_sum").cast("string"), F.lit("null")))
    return agg.select(*_bounds(), "row_count", "vc_sum", line.alias("line"))


def event_window_report(df: DataFrame, size: int = 10, ts: str = "ts") -> DataFrame:
    """One text line per event-time window of all rows: bounds, count and readings in seq order."""
    timed = df.filter(F.col(ts).isNotNull()).withColumn("__s", window_start_of(ts, size))
    agg = timed.groupBy("__s").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.struct("seq", sensor_text().alias("text")))).alias("items"))
    start = as_timestamp(F.col("__s"))
    end = as_timestamp(F.col("__s") + size)
    return agg.select(start.alias("window_start"),
                      window_line(start, end, F.col("n"), F.transform("items", lambda x: x["text"])).alias("line"))
