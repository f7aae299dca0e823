"""Jobs that read a table of a folder as a stream, up to its end.

Each run works in a fresh folder below ``spark.checkpoint.dir`` and returns what the stream
has written there. To keep a stream running, use :mod:`rivulet.streaming` with folders of
your own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import scratch_path
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming import live_windows, word_count
from rivulet.streaming.accounts import start_guessed_logins
from rivulet.streaming.batches import read_all_batches
from rivulet.streaming.bucketed import BucketedTable
from rivulet.streaming.readings import start_latest_levels


def _finish(query: StreamingQuery) -> None:
    """Wait for the query to take in all that is there; a failed one raises."""
    query.awaitTermination()


def live_arrival_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-second arrival-time windows over the stream of readings, each reported once, the last one too."""
    root = scratch_path(spark, "live-windows")
    clock, out, checkpoint = f"{root}/clock", f"{root}/windows", f"{root}/checkpoint"
    live_windows.open_clock(spark, clock)
    readings = stream_table(spark, folder, "readings")
    _finish(live_windows.start(readings, clock, out, checkpoint))
    live_windows.end_input(spark, clock)
    _finish(live_windows.start(readings, clock, out, checkpoint))
    return live_windows.finished(spark, out)


def current_sensor_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The latest healthy level of every sensor, from a table that the stream of readings keeps up to date."""
    root = scratch_path(spark, "sensor-levels")
    levels = BucketedTable(spark, f"{root}/levels", "id")
    _finish(start_latest_levels(stream_table(spark, folder, "readings"), levels, f"{root}/checkpoint"))
    return levels.read()


def word_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a word in the stream of text lines, with that word's count so far."""
    root = scratch_path(spark, "word-updates")
    totals = BucketedTable(spark, f"{root}/totals", "word")
    _finish(word_count.start_updates(stream_table(spark, folder, "text_lines"), totals, f"{root}/updates", f"{root}/checkpoint"))
    return read_all_batches(spark, f"{root}/updates").drop("batch")


def guessed_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Logins in the stream of requests that succeed after five or more wrong passwords."""
    root = scratch_path(spark, "guessed-logins")
    failures = BucketedTable(spark, f"{root}/failures", "name")
    requests, accounts = stream_table(spark, folder, "requests"), read_table(spark, folder, "accounts")
    _finish(start_guessed_logins(requests, accounts, failures, f"{root}/reported", f"{root}/checkpoint"))
    return read_all_batches(spark, f"{root}/reported").drop("batch")
