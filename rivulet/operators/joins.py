"""Keyed stream joins over tables: same-window, interval (with late side outputs), as-of.

Time-bounded joins are equi-joins on (key, time bucket) plus a range filter, so a hot key
is spread over as many tasks as it has buckets, and candidate pairs never exceed the
pairs of two neighbouring buckets. Nothing here uses a cross join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.lateness import as_timestamp, window_start_of
from rivulet.operators.scan import running


class IntervalJoin(NamedTuple):
    pairs: DataFrame
    late_left: DataFrame
    late_right: DataFrame


def window_join(left: DataFrame, right: DataFrame, key: str = "id", ts: str = "ts", size: int = 10) -> DataFrame:
    """Inner join on the key and the same epoch-aligned tumbling window of ``size`` seconds.

    Every pair of rows in the same (key, window) comes out once. Null keys and null times
    never match. ``left`` brings ``seq, key, ts, vc``; ``right`` brings ``seq, key, ts, v``.
    """
    lw = left.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        key, window_start_of(ts, size).alias("__w"), F.col("seq").alias("left_seq"), F.col(ts).alias("left_ts"), "vc")
    rw = right.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        key, window_start_of(ts, size).alias("__w"), F.col("seq").alias("right_seq"), F.col(ts).alias("right_ts"), "v")
    joined = lw.join(rw, [key, "__w"], "inner")
    return joined.select(key, as_timestamp(F.col("__w")).alias("window_start"), "left_seq", "left_ts", "vc",
                         "right_seq", "right_ts", "v")


def interval_pairs(left: DataFrame, right: DataFrame, lower: int, upper: int, key: str = "id",
                   ts: str = "ts") -> DataFrame:
    """Inner join on the key where ``left.ts + lower <= right.ts <= left.ts + upper``.

    Left rows go to bucket ``ts div width`` (width = upper - lower, at least 1); each right
    row is copied to the at most two left buckets its range can touch.
    """
    if lower > upper:
        raise ValueError("lower bound must not exceed upper bound")
    width = max(1, upper - lower)
    lw = left.filter(F.col(key).isNotNull()).select(
        key, F.floor(F.col(ts) / width).alias("__b"), F.col("seq").alias("left_seq"), F.col(ts).alias("left_ts"), "vc")
    lo_b = F.floor((F.col(ts) - upper) / width)
    hi_b = F.floor((F.col(ts) - lower) / width)
    rw = right.filter(F.col(key).isNotNull()).select(
        key, F.explode(F.sequence(lo_b, hi_b)).alias("__b"), F.col("seq").alias("right_seq"),
        F.col(ts).alias("right_ts"), "v")
    joined = lw.join(rw, [key, "__b"], "inner").filter(
        (F.col("right_ts") >= F.col("left_ts") + lower) & (F.col("right_ts") <= F.col("left_ts") + upper))
    return joined.select(key, "left_seq", "left_ts", "vc", "right_seq", "right_ts", "v")


def interval_join_with_late(left: DataFrame, right: DataFrame, lower: int = -2, upper: int = 2, delay: int = 3,
                            key: str = "id", ts: str = "ts", arrival: str = "arrival",
                            block_width: int | None = None) -> IntervalJoin:
    """Interval join of two timed inputs read as one stream, with rows behind the joint watermark set aside.

    The inputs form one stream ordered by ``arrival``, then left before right, then ``seq``.
    A side's watermark is the greatest time of its earlier rows minus ``delay``. Once both
    sides have had a row, a row whose time is below the smaller watermark is late: it is
    neither matched nor kept, and goes to its side's late output. Rows with a null time are
    dropped; null keys never match but still move the watermarks.
    """
    def side(df: DataFrame, s: int, value: str, time: str) -> DataFrame:
        return df.filter(F.col(ts).isNotNull()).select(
            "seq", key, F.col(ts).alias(time), F.col(value).alias("__value"), (F.unix_micros(F.col(arrival)) * 2 + s).alias("__order"))

    both = side(left, 0, "vc", "__left_ts").unionByName(side(right, 1, "v", "__right_ts"), allowMissingColumns=True)
    scanned = running(both, "__order", {"__lmax": ("max", F.col("__left_ts")), "__rmax": ("max", F.col("__right_ts"))},
                      inclusive=False, block_width=block_width, tiebreak=["seq"])
    joint = F.least(F.col("__lmax") - delay, F.col("__rmax") - delay)
    late = F.col("__lmax").isNotNull() & F.col("__rmax").isNotNull() & (F.col(ts) < joint)
    # Both sides take the same columns of the scan, so that its rows are read and shuffled once for the two.
    flagged = scanned.withColumn(ts, F.coalesce("__left_ts", "__right_ts")).withColumn("__late", late)
    lefts = flagged.filter(F.col("__left_ts").isNotNull()).select("seq", key, ts, F.col("__value").alias("vc"), "__late")
    rights = flagged.filter(F.col("__right_ts").isNotNull()).select("seq", key, ts, F.col("__value").alias("v"), "__late")
    pairs = interval_pairs(lefts.filter(~F.col("__late")), rights.filter(~F.col("__late")), lower, upper, key, ts)
    return IntervalJoin(pairs, lefts.filter("__late").drop("__late"), rights.filter("__late").drop("__late"))


def neighbour_levels(events: DataFrame, readings: DataFrame, key: str = "id", ts: str = "ts",
                     horizon: int = 600, block_width: int | None = None) -> DataFrame:
    """For each event, the level of the reading just before it and the first one after it.

    ``before``: the reading of the same key with the greatest ``ts <= event.ts``;
    ``after``: the one with the least ``ts > event.ts``, at most ``horizon`` seconds later.
    Equal times prefer the lowest ``seq``. Both are as-of lookups in one keyed scan over the
    merged rows in time order, so a busy sensor is spread over many blocks. Where events share
    a ``seq``, each comes with the level after every one of them.
    """
    r = readings.filter(F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col("vc").isNotNull()).select(
        F.lit(0).alias("__kind"), "seq", key, ts, F.struct(ts, (-F.col("seq")).alias("s"), "vc").alias("__reading"))
    e = events.filter(F.col(key).isNotNull() & F.col("seq").isNotNull()).select(F.lit(1).alias("__kind"), "seq", key, ts, "v")
    found = running(r.unionByName(e, allowMissingColumns=True), ts, {"__before": ("max", F.col("__reading")), "__after": ("next", "__reading")},
                    keys=[key], block_width=block_width, tiebreak=["__kind", "seq"], bounds_from=readings.select(ts).unionByName(events.select(ts)))
    after_vc = F.when(F.col("__after")[ts] <= F.col(ts) + horizon, F.col("__after.vc"))
    levels = found.filter("__kind = 1").select("seq", key, ts, "v", F.col("__before.vc").alias("before_vc"), F.struct(after_vc.alias("after_vc")).alias("__found"))
    shared = levels.withColumn("__found", F.collect_list("__found").over(Window.partitionBy("seq")))
    out = shared.select("seq", key, ts, "v", "before_vc", F.inline("__found"))
    return out.withColumn("change", F.col("after_vc").cast("long") - F.col("before_vc").cast("long"))
