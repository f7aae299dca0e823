"""Plans stay JVM-side, never pair all rows, and push criteria into the Parquet scan."""

import contextlib
import inspect
import io

import pytest

from rivulet.plans import schedules, sensors, text
# Jobs whose work is a model fit or whose planning itself runs a job are checked elsewhere.
SKIP = {"sensor_profile_clusters"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job,expected", [
    ("schedule_criteria_select", "IsNull(completed)"),
    ("criteria_null_checks", "IsNull(title)"),
    ("criteria_compare", "GreaterThanOrEqual(title,p)"),
    ("criteria_in_list", "In(completed, [0,2])"),
    ("criteria_between", "GreaterThanOrEqual(sid,1000)"),
    ("criteria_like", "StringContains(title,pump)"),
    ("count_matching_schedules", "EqualTo(completed,0)"),
])
def test_criteria_reach_the_scan(spark, data_root, job, expected):
    plan = _plan(getattr(schedules, job)(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and any(expected in line for line in pushed), pushed


def test_projection_reads_only_needed_columns(spark, data_root):
    plan = _plan(sensors.map_sensor_ids(spark, f"{data_root}/sf0.001"))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema == ["ReadSchema: struct<seq:bigint,id:string>"]


@pytest.mark.parametrize("job,scans", [("adjustment_effect", 4), ("reading_gaps", 1), ("interval_join_with_late_sides", 4)])
def test_tables_are_not_read_again_for_the_same_rows(spark, data_root, job, scans):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else a plan shows reused shuffles only after it ran
    try:
        plan = getattr(sensors, job)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan parquet") == scans
