"""Stream joins over tables equal their reference SQL; the interval join's late sides on a small case."""

import datetime as dt

import pytest

from rivulet.operators.joins import interval_join_with_late, neighbour_levels, window_join
from rivulet.plans import sensors, sensors_sql
from tests.conftest import assert_same_rows, duck

JOBS = ["window_join_readings_adjustments", "interval_join_with_late_sides", "adjustment_effect"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_root, folder_name, job):
    folder = f"{data_root}/{folder_name}"
    got = getattr(sensors, job)(spark, folder)
    expected = duck(folder, getattr(sensors_sql, job.upper() + "_SQL"))
    assert_same_rows(got, expected, got.columns)


def _sides(spark, left_rows, right_rows):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # The two sides alternate in arrival, left first.
    left = spark.createDataFrame([(i, k, ts, 0, t0 + dt.timedelta(seconds=2 * i)) for i, (k, ts) in enumerate(left_rows)],
                                 "seq long, id string, ts long, vc int, arrival timestamp")
    right = spark.createDataFrame([(i, k, ts, v, t0 + dt.timedelta(seconds=2 * i + 1)) for i, (k, ts, v) in enumerate(right_rows)],
                                  "seq long, id string, ts long, v int, arrival timestamp")
    return left, right


RIGHT = [("a", 1, 1), ("a", 11, 1), ("b", 2, 1), ("b", 12, 1), ("c", 14, 1), ("d", 15, 1)]


def test_interval_join_late_sides(spark):
    left, right = _sides(spark, [("a", 1), ("a", 9), ("b", 3), ("c", 4)], RIGHT)
    res = interval_join_with_late(left, right, -2, 2, 3, block_width=2)
    assert sorted((r.id, r.left_ts, r.right_ts) for r in res.pairs.collect()) == [("a", 1, 1), ("a", 9, 11)]
    assert sorted((r.id, r.ts) for r in res.late_left.collect()) == [("b", 3), ("c", 4)]
    assert sorted((r.id, r.ts) for r in res.late_right.collect()) == [("b", 2)]


def test_interval_join_without_watermark_pressure(spark):
    left, right = _sides(spark, [("a", 1), ("a", 9), ("b", 3), ("c", 4)], RIGHT)
    res = interval_join_with_late(left, right, -2, 2, delay=1000)
    assert sorted((r.id, r.left_ts, r.right_ts) for r in res.pairs.collect()) == [("a", 1, 1), ("a", 9, 11), ("b", 3, 2)]


def test_window_join_matches_by_window_not_distance(spark):
    left, right = _sides(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("e", 9), ("e", 10)],
                         RIGHT + [("e", 11, 1), ("e", 19, 1)])
    got = sorted((r.id, r.left_ts, r.right_ts) for r in window_join(left, right).collect())
    assert got == [("a", 1, 1), ("a", 2, 1), ("b", 3, 2), ("e", 10, 11), ("e", 10, 19)]


@pytest.mark.parametrize("block_width", [1, 7, None])
def test_neighbour_levels_on_odd_rows(spark, block_width):
    readings = spark.createDataFrame(
        [(1, "a", 10, 5), (2, "a", 10, 6), (4, "a", 20, 8), (3, "a", 20, 7), (5, "a", 15, None), (6, None, 12, 1), (7, "a", None, 1), (8, "b", 900, 9)],
        "seq long, id string, ts long, vc int")
    events = spark.createDataFrame(
        [(1, "a", 10, 1), (2, "a", 9, None), (3, "a", 20, 1), (4, "a", None, 1), (5, None, 10, 1), (6, "b", 300, 1), (7, "b", 299, 1), (8, "c", 10, 1),
         (9, "a", 12, 1), (9, "b", 901, 2)], "seq long, id string, ts long, v int")
    got = neighbour_levels(events, readings, block_width=block_width).select("seq", "id", "before_vc", "after_vc", "change").collect()
    expected = [(1, "a", 5, 7, 2), (2, "a", None, 5, None), (3, "a", 7, None, None), (4, "a", None, None, None), (6, "b", None, 9, None),
                (7, "b", None, None, None), (8, "c", None, None, None),
                # Events that share a seq each come with the level after every one of them.
                (9, "a", 5, 7, 2), (9, "a", 5, None, None), (9, "b", 9, 7, -2), (9, "b", 9, None, None)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_interval_join_keeps_null_keys_and_repeated_rows(spark):
    left, right = _sides(spark, [("a", 1), ("a", 9), (None, 20), ("a", 3), ("a", None)], RIGHT + [(None, 20, 1)])
    res = interval_join_with_late(left.union(left), right, -2, 2, 3)
    assert sorted((r.left_seq, r.right_seq) for r in res.pairs.collect()) == [(0, 0), (0, 0), (1, 1), (1, 1)]
    assert sorted((r.seq, r.ts) for r in res.late_left.collect()) == [(3, 3), (3, 3)]
    assert [c for c, _ in res.late_left.dtypes + res.late_right.dtypes] == ["seq", "id", "ts", "vc", "seq", "id", "ts", "v"]
