"""Small worked examples: generated readings, shifted times, windows, joins and lateness edges."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.operators import lateness, transforms, windows
from rivulet.operators.joins import window_join
from rivulet.sources.generated import sensor_sequence


def _generated(spark, n=100):
    gen = sensor_sequence(spark, n).withColumn("seq", F.col("ts"))
    return gen


def test_shifted_times_give_21_window_results_and_10_late_rows(spark):
    shifted = transforms.shift_event_times(_generated(spark))
    order = [r.ts for r in shifted.orderBy("seq").limit(20).collect()]
    assert order == [0, 1, 2, 3, 4, 5, 13, 7, 16, 9, 10, 11, 12, 13, 14, 15, 23, 17, 26, 19]
    emissions, late = lateness.window_emissions(shifted, block_width=7)
    rows = {(r.window_start.replace(tzinfo=None) if r.window_start.tzinfo else r.window_start, r.firing): r.row_count
            for r in emissions.collect()}
    assert len(rows) == 21
    epoch = dt.datetime(1970, 1, 1)
    assert rows[(epoch, 0)] == 6 and rows[(epoch, 1)] == 7
    for w in range(10, 100, 10):
        start = epoch + dt.timedelta(seconds=w)
        assert rows[(start, 0)] == 8 and rows[(start, 1)] == 9
    assert rows[(epoch + dt.timedelta(seconds=100), 0)] == 2
    assert sorted(r.ts for r in late.collect()) == list(range(9, 100, 10))
    classes = lateness.classify(shifted).groupBy("class").count().collect()
    assert {r["class"]: r["count"] for r in classes} == {"on_time": 80, "refire": 10, "late": 10}


def test_arrival_windows_of_generated_readings(spark):
    gen = _generated(spark).withColumn("arrival", F.timestamp_millis((F.col("seq") * 1000 / 3).cast("long")))
    got = {r.row_count: (r.id, r.vc) for r in windows.window_reduce(gen).collect()}
    assert sorted(r.row_count for r in windows.window_reduce(gen).collect()) == [10, 30, 30, 30]
    sums = sorted((r.id, r.vc) for r in windows.window_reduce(gen).collect())
    assert sums == [("sensor_0", 8555), ("sensor_30", 61655), ("sensor_60", 168755), ("sensor_90", 89385)]
    assert got[10] == ("sensor_90", 89385)


def test_event_windows_negative_times_and_nulls(spark):
    df = spark.createDataFrame([(0, -1, 1), (1, 9, 1), (2, 10, 1), (3, None, 1)], "seq long, ts long, vc int")
    starts = sorted(r.window_start.timestamp() for r in lateness.event_time_windows(df).collect())
    assert starts == [-10.0, 0.0, 10.0]


def test_lateness_edges_after_a_maximum(spark):
    # Time 5 arriving after a maximum of 12, 13, 15 or 16 (window [0, 10), 3 s delay, 3 s lateness).
    got = []
    for m in (12, 13, 15, 16):
        df = spark.createDataFrame([(0, m), (1, 5)], "seq long, ts long")
        got.append([r["class"] for r in lateness.classify(df).orderBy("seq").collect()][1])
    assert got == ["on_time", "refire", "refire", "late"]


def test_many_to_many_keyed_join(spark):
    left = spark.createDataFrame([(1, "a1"), (1, "a2"), (2, "b"), (3, "c")], "id int, name string")
    right = spark.createDataFrame([(1, "aa1", 1), (1, "aa2", 2), (2, "bb", 1), (3, "cc", 1)], "id int, name string, n int")
    pairs = sorted(f"{r[0]}-{r[1]}" for r in left.join(right.withColumnRenamed("name", "rname"), "id")
                   .select("name", "rname").collect())
    assert pairs == ["a1-aa1", "a1-aa2", "a2-aa1", "a2-aa2", "b-bb", "c-cc"]


def test_window_join_fixture(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    left = spark.createDataFrame([(i, k, ts, 0, t0) for i, (k, ts) in enumerate([("a", 1), ("a", 2), ("b", 3), ("c", 4)])],
                                 "seq long, id string, ts long, vc int, arrival timestamp")
    right = spark.createDataFrame([(i, k, ts, v, t0) for i, (k, ts, v) in enumerate(
        [("a", 1, 1), ("a", 11, 1), ("b", 2, 1), ("b", 12, 1), ("c", 14, 1), ("d", 15, 1)])],
        "seq long, id string, ts long, v int, arrival timestamp")
    got = sorted((r.id, r.left_ts, r.right_ts) for r in window_join(left, right).collect())
    assert got == [("a", 1, 1), ("a", 2, 1), ("b", 3, 2)]
