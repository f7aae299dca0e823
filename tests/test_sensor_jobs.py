"""Every readings job equals its reference SQL, on the regular tables and the odd ones."""

import pytest

from rivulet.operators.readings import reading_gaps
from rivulet.plans import sensors, sensors_sql
from tests.conftest import assert_same_rows, duck

JOBS = [
    "map_sensor_ids", "filter_sensor_readings", "flatmap_sensor_fields", "rewrite_event_times",
    "route_hot_sensor", "render_labelled_lines", "connect_two_streams", "clean_readings", "dedupe_readings",
    "hourly_sensor_stats", "sensor_fault_report", "reading_gaps", "keyed_running_sum", "watermark_monotonic",
    "watermark_bounded", "classify_lateness", "window_event_time", "window_late_rows", "late_data_event_windows",
    "keyed_event_windows", "late_rate_per_gateway", "gateway_watermark_report", "arrival_window_reduce",
    "arrival_window_sum_text", "arrival_window_contents", "arrival_window_aggregate_report", "format_window_report",
    "key_by_sensor", "late_data_side_output", "clean_readings_rejects", "sensor_level_trend",
    "late_window_corrections", "site_daily_report", "hourly_levels_filled", "readings_with_valve_setting",
    "watermark_delay_choice",
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_root, folder_name, job):
    folder = f"{data_root}/{folder_name}"
    got = getattr(sensors, job)(spark, folder)
    expected = duck(folder, getattr(sensors_sql, job.upper() + "_SQL"))
    assert_same_rows(got, expected, got.columns)


@pytest.mark.parametrize("gap", [-5, 0, 1, 10, 600])
def test_gaps_lie_between_distinct_times(spark, gap):
    times = [-1300, -700, -699, -98, -1, 0, 0, 1, 9, 10, 20, 31, 599, 600, 1200, 1201, 1802, 5000, None]
    df = spark.createDataFrame([(k, t) for k in ("a", "b", None) for t in times if k != "b" or t != 600] * 2, "id string, ts long")
    expected = []
    for k in ("a", "b"):
        distinct = sorted({t for t in times if t is not None and (k != "b" or t != 600)})
        expected += [(k, x, y, y - x) for x, y in zip(distinct, distinct[1:]) if y - x > gap]
    for width in (None, 50):
        assert sorted(map(tuple, reading_gaps(df, gap, block_width=width).collect())) == expected
