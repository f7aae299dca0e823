"""Stream joins.

:func:`start_interval_join` runs the interval join with late side outputs over one merged
stream of both inputs, keeping each side's greatest time and the rows that can still
match as per-batch state.

:func:`unbounded_join` joins two streams on a key over their whole history: Spark keeps
both sides in its state store (checkpointed, so a restart keeps them) and emits each
matching pair once, whichever side arrives first. Without a watermark the state is never
evicted; it grows with the inputs, as the operator requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.joins import interval_pairs
from rivulet.operators.scan import running
from rivulet.streaming.batches import previous_batch, write_batch


def unbounded_join(accounts: DataFrame, items: DataFrame, key: str = "uid") -> DataFrame:
    """Accounts joined with the items they own; each pair once."""
    left = accounts.select(key, "username")
    right = items.filter(F.col(key).isNotNull()).select(key, "sid", "title", "completed")
    return left.join(right, key, "inner").select(key, "username", "sid", "title", "completed")



MERGED_SCHEMA = "side int, seq long, id string, ts long, vc int, v int, arrival timestamp"
LEFT, RIGHT = 0, 1


def merge_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """One stream of both inputs with a ``side`` tag (0 left, 1 right)."""
    a = left.select(F.lit(LEFT).alias("side"), "seq", "id", "ts", "vc", F.lit(None).cast("int").alias("v"), "arrival")
    b = right.select(F.lit(RIGHT).alias("side"), "seq", "id", "ts", F.lit(None).cast("int").alias("vc"), "v", "arrival")
    return a.unionByName(b)


def interval_step(spark, batch: DataFrame, buffer: DataFrame | None, lmax: int | None, rmax: int | None,
                  lower: int = -2, upper: int = 2, delay: int = 3):
    """One micro-batch of the interval join: (pairs, late rows, next buffer, lmax, rmax).

    Rows of the batch are ordered by (arrival, side, seq); a side's watermark is its
    greatest earlier time minus ``delay``, seeded by the greatest times of earlier
    batches. Non-late new rows pair with buffered and new rows of the other side; the
    buffer keeps only rows a future non-late row can still reach.
    """
    timed = batch.filter(F.col("ts").isNotNull()).withColumn(
        "__order", F.unix_micros(F.col("arrival")) * 2 + F.col("side"))
    is_left = F.col("side") == LEFT
    scanned = running(timed, "__order", {"__l": ("max", F.when(is_left, F.col("ts"))),
                                         "__r": ("max", F.when(~is_left, F.col("ts")))},
                      inclusive=False, tiebreak=["seq"])
    lm = F.greatest(F.col("__l"), F.lit(lmax).cast("long"))
    rm = F.greatest(F.col("__r"), F.lit(rmax).cast("long"))
    late = lm.isNotNull() & rm.isNotNull() & (F.col("ts") < F.least(lm - delay, rm - delay))
    flagged = scanned.withColumn("__late", late).drop("__l", "__r", "__order")
    fresh = flagged.filter(~F.col("__late")).drop("__late")
    if buffer is None:
        buffer = spark.createDataFrame([], MERGED_SCHEMA)
    old = buffer.select(*fresh.columns)
    pairs = interval_pairs(fresh.filter(is_left), old.filter(~is_left).unionByName(fresh.filter(~is_left)),
                           lower, upper).unionByName(
        interval_pairs(old.filter(is_left), fresh.filter(~is_left), lower, upper))
    maxima = timed.groupBy().agg(F.max(F.when(is_left, F.col("ts"))).alias("l"),
                                 F.max(F.when(~is_left, F.col("ts"))).alias("r")).first()
    new_l = max([x for x in (lmax, maxima["l"]) if x is not None], default=None)
    new_r = max([x for x in (rmax, maxima["r"]) if x is not None], default=None)
    kept = old.unionByName(fresh)
    if new_l is not None and new_r is not None:
        wm = min(new_l, new_r) - delay
        kept = kept.filter((is_left & (F.col("ts") >= wm - upper)) | (~is_left & (F.col("ts") >= wm + lower)))
    late_rows = flagged.filter(F.col("__late")).select("side", "seq", "id", "ts", "vc", "v")
    return pairs, late_rows, kept, new_l, new_r


def start_interval_join(spark, merged: DataFrame, out_path: str, checkpoint: str, lower: int = -2, upper: int = 2,
                        delay: int = 3, trigger: dict | None = None):
    """Run the interval join over a merged stream; writes pairs, late rows, buffer and maxima per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        buffer = previous_batch(spark, f"{out_path}/buffer", batch_id)
        prev = previous_batch(spark, f"{out_path}/max", batch_id)
        lmax = prev.first()["l"] if prev is not None else None
        rmax = prev.first()["r"] if prev is not None else None
        pairs, late, kept, new_l, new_r = interval_step(spark, batch, buffer, lmax, rmax, lower, upper, delay)
        write_batch(pairs, f"{out_path}/pairs", batch_id)
        write_batch(late, f"{out_path}/late", batch_id)
        write_batch(kept, f"{out_path}/buffer", batch_id)
        write_batch(spark.createDataFrame([(new_l, new_r)], "l long, r long"), f"{out_path}/max", batch_id)

    writer = merged.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def window_join_stream(left: DataFrame, right: DataFrame, size: int = 10, delay: str = "3 seconds") -> DataFrame:
    """Same-window join of two streams with Spark's stream-stream join.

    Each side gets an event-time column and a watermark; the join is on the key and the
    tumbling window, so state for a window is dropped once both watermarks pass it. Only
    the window is kept on the joined rows (a stream cannot carry two watermarked time
    columns into one output), with the times as plain numbers.
    """
    def side(df: DataFrame, prefix: str, measure: str) -> DataFrame:
        timed = df.filter(F.col("id").isNotNull() & F.col("ts").isNotNull()).withColumn(
            f"{prefix}_time", F.timestamp_seconds(F.col("ts")))
        timed = timed.withWatermark(f"{prefix}_time", delay)
        return timed.select("id", F.window(f"{prefix}_time", f"{int(size)} seconds").alias("window"),
                            F.col("seq").alias(f"{prefix}_seq"), F.col("ts").alias(f"{prefix}_ts"), measure)

    joined = side(left, "left", "vc").join(side(right, "right", "v"), ["id", "window"], "inner")
    return joined.select("id", F.col("window.start").alias("window_start"), "left_seq", "left_ts", "vc",
                         "right_seq", "right_ts", "v")
