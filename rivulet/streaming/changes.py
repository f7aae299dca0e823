"""The change feed applied incrementally: per micro-batch, or per calendar day with resume.

A stream keeps the table in buckets (:mod:`rivulet.streaming.bucketed`), and a batch reads and
writes only the buckets of the keys that it names. New keys are numbered from the greatest key
seen so far, which is kept beside the table. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.text import day_of
from rivulet.operators import history as H
from rivulet.operators.changefeed import Applied, apply_changes, named_keys
from rivulet.streaming.batches import previous_batch, read_log, write_batch
from rivulet.streaming.bucketed import BEFORE_ALL, BUCKETS, BucketedTable

PROGRESS_SCHEMA = "day date, hi long, attempt string"


def _step(table: DataFrame, changes: DataFrame, hi: int | None, key: str, columns) -> Applied:
    """Apply one step of changes, numbering new keys after ``hi`` when it is known."""
    base = F.lit(hi) if hi is not None else None
    return apply_changes(table, changes, key=key, columns=columns, base_key=base)


def _items(spark: SparkSession, out_path: str, key: str, buckets: int) -> BucketedTable:
    return BucketedTable(spark, f"{out_path}/snapshot", key, buckets)


def _versions(spark: SparkSession, out_path: str, key: str, buckets: int) -> BucketedTable:
    return BucketedTable(spark, f"{out_path}/history", key, buckets)


def start(spark: SparkSession, start_table: str, changes: DataFrame, out_path: str, checkpoint: str,
          key: str = "sid", columns=("uid", "title", "completed"), trigger: dict | None = None, buckets: int = BUCKETS,
          keep_history: bool = False) -> StreamingQuery:
    """Apply a stream of changes batch by batch, starting from the snapshot at ``start_table``.

    Read the table with :func:`latest_snapshot`. Batch ``n`` also writes its rejects under
    ``out_path/rejects/batch=n`` and the greatest key seen under ``out_path/state/batch=n``.
    ``keep_history`` keeps every version of every row as well, for :func:`version_history`.
    """
    items, versions = _items(spark, out_path, key, buckets), _versions(spark, out_path, key, buckets)
    if items.is_empty():
        items.write(spark.read.parquet(start_table).select(key, *columns), BEFORE_ALL)
    if keep_history and versions.is_empty():
        versions.write(H.first_versions(spark.read.parquet(start_table), key, columns), BEFORE_ALL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = previous_batch(spark, f"{out_path}/state", batch_id)
        hi = state.first()["hi"] if state is not None else items.read(batch_id).agg(F.max(key)).first()[0] or 0
        touched = items.touched(named_keys(batch, F.lit(hi), key))
        applied = _step(items.read(batch_id, touched), batch, hi, key, columns)
        if touched:
            items.write(applied.snapshot, batch_id, touched)
            if keep_history:
                versions.write(H.extend_history(versions.read(batch_id, touched), batch, hi, key, columns=columns), batch_id, touched)
        write_batch(applied.rejects, f"{out_path}/rejects", batch_id)
        write_batch(applied.high_key, f"{out_path}/state", batch_id)

    writer = changes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_snapshot(spark: SparkSession, out_path: str, key: str = "sid", buckets: int = BUCKETS) -> DataFrame:
    """The table as the last completed batch left it."""
    return _items(spark, out_path, key, buckets).read()


def version_history(spark: SparkSession, out_path: str, key: str = "sid", buckets: int = BUCKETS) -> DataFrame:
    """Every version of every row up to the last completed batch, if the stream keeps them."""
    return _versions(spark, out_path, key, buckets).read()


def write_daily_snapshots(spark: SparkSession, table: DataFrame, changes: DataFrame, out_path: str,
                          time_col: str = "changed_at", key: str = "sid",
                          columns=("uid", "title", "completed")) -> DataFrame:
    """Replay the feed one UTC day at a time, writing each day's snapshot under its day.

    A day is written as a new attempt folder ``snapshots/day=<d>/attempt=<id>`` (with its
    rejects beside it) and then recorded in the small table ``progress`` (day, high-water
    mark, attempt). A rerun resumes after the last recorded day and never rewrites files;
    an unrecorded attempt left by a stop is simply not read. The day list is small (one
    row per calendar day) and is the only thing brought to the driver. Returns the per-day
    report (day, items, done, rejected) read from the recorded snapshots.
    """
    days = [r["day"] for r in changes.select(day_of(time_col).alias("day")).distinct().orderBy("day").collect()]
    done = _progress(spark, out_path)
    table_now = table
    hi = None
    for day in days:
        if day in done:
            hi, attempt = done[day]
            table_now = spark.read.parquet(_day_path(out_path, "snapshots", day, attempt))
            continue
        attempt = uuid.uuid4().hex
        begin = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        # A range of the time column itself, which the scan can use to skip other days.
        todays = changes.filter((F.col(time_col) >= F.lit(begin)) & (F.col(time_col) < F.lit(begin + dt.timedelta(days=1))))
        applied = _step(table_now, todays, hi, key, columns)
        snap_path = _day_path(out_path, "snapshots", day, attempt)
        applied.snapshot.write.mode("errorifexists").parquet(snap_path)
        applied.rejects.write.mode("errorifexists").parquet(_day_path(out_path, "rejects", day, attempt))
        hi = applied.high_key.first()["hi"]
        spark.createDataFrame([(day, hi, attempt)], PROGRESS_SCHEMA) \
            .write.mode("append").parquet(f"{out_path}/progress")
        done[day] = (hi, attempt)
        table_now = spark.read.parquet(snap_path)
    return daily_report_from_files(spark, out_path)


def _day_path(out_path: str, kind: str, day, attempt: str) -> str:
    return f"{out_path}/{kind}/day={day.isoformat()}/attempt={attempt}"


def _progress(spark: SparkSession, out_path: str) -> dict:
    """Recorded days: day -> (high-water mark, attempt)."""
    rows = read_log(spark, f"{out_path}/progress", PROGRESS_SCHEMA).groupBy("day").agg(
        F.min(F.struct("attempt", "hi")).alias("p")).collect()
    return {r["day"]: (r["p"]["hi"], r["p"]["attempt"]) for r in rows}


def daily_report_from_files(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows, done rows and rejects per recorded day."""
    done = _progress(spark, out_path)
    snaps = [_day_path(out_path, "snapshots", d, a) for d, (_, a) in sorted(done.items())]
    rejects = [_day_path(out_path, "rejects", d, a) for d, (_, a) in sorted(done.items())]
    items = (spark.read.option("basePath", f"{out_path}/snapshots").parquet(*snaps).groupBy("day")
             .agg(F.count(F.lit(1)).alias("items"), F.count(F.when(F.col("completed") == 1, 1)).alias("done")))
    bad = (spark.read.option("basePath", f"{out_path}/rejects").parquet(*rejects).groupBy("day")
           .agg(F.count(F.lit(1)).alias("rejected")))
    days = spark.createDataFrame([(d,) for d in done], "day date")
    out = days.join(items.withColumn("day", F.col("day").cast("date")), "day", "left") \
        .join(bad.withColumn("day", F.col("day").cast("date")), "day", "left")
    return out.select("day", F.coalesce("items", F.lit(0)).cast("long").alias("items"),
                      F.coalesce("done", F.lit(0)).cast("long").alias("done"),
                      F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"))
