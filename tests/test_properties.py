"""Properties: lateness classes match a row-at-a-time model; routes partition their input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators import lateness, transforms

times = st.lists(st.one_of(st.none(), st.integers(-40, 120)), min_size=1, max_size=40)


def model(ts_list, size=10, delay=3, late=3):
    out, m = [], None
    for t in ts_list:
        if t is None:
            out.append(None)
            continue
        end = t - (t % size) + size
        if m is None or m < end + delay:
            out.append("on_time")
        elif m < end + delay + late:
            out.append("refire")
        else:
            out.append("late")
        m = t if m is None else max(m, t)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times, st.integers(1, 8))
def test_classes_match_row_model(spark, ts_list, width):
    df = spark.createDataFrame([(i * 3, t) for i, t in enumerate(ts_list)], "seq long, ts long")
    got = [r["class"] for r in lateness.classify(df, block_width=width).orderBy("seq").collect()]
    assert got == model(ts_list)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.sampled_from(["sensor_1", "SENSOR_1", " sensor_1", "sensor_2"])), max_size=30))
def test_routes_partition_the_input(spark, ids):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "seq long, id string")
    routed = transforms.route(df, [("sensor_1", F.col("id") == "sensor_1")], "others")
    parts = transforms.split_routes(routed, ["sensor_1", "others"])
    a = [r.seq for r in parts["sensor_1"].collect()]
    b = [r.seq for r in parts["others"].collect()]
    assert sorted(a + b) == list(range(len(ids)))
    assert set(a) == {i for i, x in enumerate(ids) if x == "sensor_1"}
