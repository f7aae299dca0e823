"""Quarantines, side outputs, change effects and generated sequences."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators import criteria as C
from rivulet.plans import schedules, sensors
from rivulet.sources import generated
from rivulet.sources.tables import read_table
from tests.test_changefeed import replay


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quarantines_and_side_outputs(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    total = read_table(spark, folder, "readings").count()
    kept = sensors.clean_readings(spark, folder).count()
    rejects = sensors.clean_readings_rejects(spark, folder)
    assert kept + rejects.count() == total
    assert rejects.filter(F.col("reason").isNull()).count() == 0
    side = {r.seq for r in sensors.late_data_side_output(spark, folder).collect()}
    assert side == {r.seq for r in sensors.window_late_rows(spark, folder).collect()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_change_rejects_and_effects(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    items, changes = read_table(spark, folder, "schedules"), read_table(spark, folder, "schedule_changes")
    _, days = replay(items.toPandas(), changes.toPandas())
    assert schedules.schedule_change_rejects(spark, folder).count() == sum(d[2] for d in days.values())
    effects = {r.op: r.affected for r in schedules.schedule_change_effects(spark, folder).collect()}
    inserted = effects.get("insert", 0) + effects.get("insert_selective", 0)
    deleted = effects.get("delete", 0)
    final = schedules.apply_schedule_changes(spark, folder).count()
    assert final == items.count() + inserted - deleted


def test_generated_sequences(spark):
    nums = [r.value for r in generated.number_sequence(spark, 100).orderBy("i").collect()]
    assert nums[0] == "Number: 0" and nums[-1] == "Number: 99" and len(nums) == 100
    rows = {r.ts: r.vc for r in generated.sensor_sequence(spark, 46342).filter("ts >= 46340").collect()}
    assert rows[46340] == 46340 * 46340 and rows[46341] == -2147479015
    assert generated.sensor_sequence(spark, 100).agg(F.sum("vc")).first()[0] == 328350


def test_ordered_puts_nulls_first_ascending(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 1)], "sid long, uid long")
    assert [r.sid for r in C.ordered(df, ("uid", False), ("sid", True)).collect()] == [1, 3, 2]
    assert [r.sid for r in C.ordered(df, ("uid", True)).collect()] == [2, 3, 1]


def test_route_directories_and_emission_lines(spark, data_root, tmp_out):
    from rivulet.operators import lateness
    from rivulet.sinks.files import write_routes

    folder = f"{data_root}/sf0.001"
    routed = sensors.route_hot_sensor(spark, folder)
    write_routes(routed, f"{tmp_out}/routes")
    back = spark.read.parquet(f"{tmp_out}/routes")
    assert back.count() == routed.count()
    assert {r.route for r in back.select("route").distinct().collect()} <= {"sensor_1", "others"}
    lines = lateness.emission_lines(sensors.late_data_event_windows(spark, folder)).collect()
    assert lines and all(r.line.startswith("window [") and " firing " in r.line for r in lines)
