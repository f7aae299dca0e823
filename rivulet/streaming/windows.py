"""Allowed-lateness event-time windows on a stream, with the late side output.

Runs inside ``foreachBatch``. The state after batch ``n`` is

* ``max_ts``: the greatest event time so far (one row), and
* ``windows``: per window still able to change, its on-time count, sum and count of
  non-null levels, how many re-firing rows it has had (with their running sums), and
  whether its first result was emitted.

Batch ``n`` classifies its rows seeded with ``max_ts`` (the table rule, in blocks), emits
one row per re-firing row (window re-emitted with every row so far), emits the first
result of every window the new maximum has fired, writes late rows to the side output,
and drops windows whose allowed lateness has passed. :func:`flush` emits the first result
of windows still open at the end of input. Every batch writes new committed attempt folders and
never rewrites earlier ones (see :mod:`rivulet.streaming.batches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.lateness import LATE, ON_TIME, REFIRE, as_timestamp, classify
from rivulet.streaming.batches import last_batch, previous_batch, read_all_batches, read_batch, write_batch

STATE_SCHEMA = ("window_start long, n0 long, s0 long, c0 long, refires long, s1 long, c1 long, "
                "first_emitted boolean")


def _emission(ws, firing, rows, vsum, size: int):
    return [as_timestamp(ws).alias("window_start"), as_timestamp(ws + size).alias("window_end"),
            firing.cast("int").alias("firing"), rows.cast("long").alias("row_count"),
            vsum.cast("long").alias("vc_sum")]


def step(spark: SparkSession, batch: DataFrame, state: DataFrame | None, max_ts: int | None, size: int = 10,
         delay: int = 3, lateness: int = 3):
    """One micro-batch: returns (emissions, late rows, next state, next max_ts)."""
    timed = batch.filter(F.col("ts").isNotNull()).select("seq", "id", "ts", "vc")
    classed = classify(timed, size, delay, lateness, seed=max_ts).withColumn("__v", F.col("vc").cast("long"))
    if state is None:
        state = spark.createDataFrame([], STATE_SCHEMA)
    on_time = classed.filter(F.col("class") == ON_TIME).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("dn0"), F.sum("__v").alias("ds0"), F.count("__v").alias("dc0"))
    merged = state.join(on_time, "window_start", "full_outer").select(
        "window_start",
        (F.coalesce("n0", F.lit(0)) + F.coalesce("dn0", F.lit(0))).alias("n0"),
        (F.when(F.col("s0").isNull() & F.col("ds0").isNull(), F.lit(None))
         .otherwise(F.coalesce("s0", F.lit(0)) + F.coalesce("ds0", F.lit(0)))).alias("s0"),
        (F.coalesce("c0", F.lit(0)) + F.coalesce("dc0", F.lit(0))).alias("c0"),
        F.coalesce("refires", F.lit(0)).alias("refires"), "s1", F.coalesce("c1", F.lit(0)).alias("c1"),
        F.coalesce("first_emitted", F.lit(False)).alias("first_emitted"))

    # Windows are few per batch (one per 10 s of event time), so ordering re-firing rows
    # within their window is small.
    w = Window.partitionBy("window_start").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    refire = classed.filter(F.col("class") == REFIRE).select(
        "window_start", F.row_number().over(w).alias("k"), F.sum("__v").over(upto).alias("ks"),
        F.count("__v").over(upto).alias("kc"))
    re = refire.join(merged, "window_start", "left")
    total_c = F.col("c0") + F.col("c1") + F.col("kc")
    total_s = F.coalesce("s0", F.lit(0)) + F.coalesce("s1", F.lit(0)) + F.coalesce("ks", F.lit(0))
    refire_out = re.select(*_emission(F.col("window_start"), F.col("refires") + F.col("k"),
                                      F.col("n0") + F.col("refires") + F.col("k"),
                                      F.when(total_c > 0, total_s), size))
    per_window_refire = refire.groupBy("window_start").agg(
        F.max("k").alias("dk"), F.max_by("ks", "k").alias("dks"), F.max_by("kc", "k").alias("dkc"))
    merged = merged.join(per_window_refire, "window_start", "left").select(
        "window_start", "n0", "s0", "c0", (F.col("refires") + F.coalesce("dk", F.lit(0))).alias("refires"),
        F.when(F.col("s1").isNull() & F.col("dks").isNull(), F.lit(None))
        .otherwise(F.coalesce("s1", F.lit(0)) + F.coalesce("dks", F.lit(0))).alias("s1"),
        (F.col("c1") + F.coalesce("dkc", F.lit(0))).alias("c1"), "first_emitted")

    batch_max = timed.agg(F.max("ts").alias("m")).first()["m"]
    candidates = [x for x in (max_ts, batch_max) if x is not None]
    new_max = max(candidates) if candidates else None
    if new_max is None:
        fired = F.lit(False)
        expired = F.lit(False)
    else:
        fired = F.col("window_start") + size + delay <= F.lit(new_max)
        expired = F.col("window_start") + size + delay + lateness <= F.lit(new_max)
    first_out = merged.filter(fired & ~F.col("first_emitted") & (F.col("n0") > 0)).select(
        *_emission(F.col("window_start"), F.lit(0), F.col("n0"), F.col("s0"), size))
    next_state = merged.withColumn("first_emitted", F.col("first_emitted") | fired).filter(~expired)
    late = classed.filter(F.col("class") == LATE).select("seq", "id", "ts", "vc")
    return first_out.unionByName(refire_out), late, next_state, new_max


def flush(state: DataFrame, size: int = 10) -> DataFrame:
    """First results of windows never fired before the input ended."""
    return state.filter(~F.col("first_emitted") & (F.col("n0") > 0)).select(
        *_emission(F.col("window_start"), F.lit(0), F.col("n0"), F.col("s0"), size))


def start(spark: SparkSession, readings: DataFrame, out_path: str, checkpoint: str, size: int = 10, delay: int = 3,
          lateness: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Run the windows over a stream; writes ``emissions``, ``late``, ``state`` and ``max`` per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        state = previous_batch(spark, f"{out_path}/state", batch_id)
        prev = previous_batch(spark, f"{out_path}/max", batch_id)
        max_ts = prev.first()["max_ts"] if prev is not None else None
        emissions, late, next_state, new_max = step(spark, batch, state, max_ts, size, delay, lateness)
        write_batch(emissions, f"{out_path}/emissions", batch_id)
        write_batch(late, f"{out_path}/late", batch_id)
        write_batch(next_state, f"{out_path}/state", batch_id)
        write_batch(spark.createDataFrame([(new_max,)], "max_ts long"), f"{out_path}/max", batch_id)

    writer = readings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def final_emissions(spark: SparkSession, out_path: str, size: int = 10) -> DataFrame:
    """Every emission so far plus the flush of still-open windows, as of the last batch."""
    last = last_batch(spark, f"{out_path}/max")
    state = read_batch(spark, f"{out_path}/state", last) if last is not None else None
    emitted = read_all_batches(spark, f"{out_path}/emissions").drop("batch")
    if state is None:
        return emitted
    return emitted.unionByName(flush(state, size))
