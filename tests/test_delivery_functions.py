"""Delivery pieces that run without a broker or a database."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rivulet.plans.delivery import readings_as_records
from rivulet.sinks import jdbc as jdbc_sink
from rivulet.sources.jdbc import range_predicates
from rivulet.sources.topic import dedupe_by_key, record_values


def _holds(pred: str, key: int | None) -> bool:
    expr = pred.replace("sid", "k").replace(" AND ", " and ").replace(" OR ", " or ").replace("1 = 1", "True")
    expr = expr.replace("k IS NULL", "(k is None)")
    if key is None:
        return "IS NULL" in pred
    return bool(eval(expr, {"k": key}))


@settings(max_examples=60, deadline=None)
@given(st.integers(-1000, 1000), st.integers(0, 5000), st.integers(1, 20))
def test_key_ranges_cover_every_key_once(lo, span, parts):
    hi = lo + span
    preds = range_predicates("sid", lo, hi, parts)
    for key in [None, lo - 5, lo, hi, hi + 7, lo + span // 2]:
        assert sum(_holds(p, key) for p in preds) == 1


def test_topic_records_roundtrip(spark):
    readings = spark.createDataFrame([(1, "sensor_1", 5, None), (2, None, None, 3), (3, "sensor_1", 5, None)],
                                     "seq long, id string, ts long, vc int")
    records = readings_as_records(readings)
    # A topic returns keys and values as bytes; a repeated delivery of seq 1 is made up here.
    as_read = records.unionByName(records.filter("key = '1'")).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    values = sorted(r.value for r in record_values(as_read).collect())
    assert values.count("WaterSensor{id='sensor_1', ts=5, vc=null}") == 3
    kept = {r.key: r.value for r in dedupe_by_key(as_read).collect()}
    assert kept == {"1": "WaterSensor{id='sensor_1', ts=5, vc=null}",
                    "2": "WaterSensor{id='null', ts=null, vc=3}",
                    "3": "WaterSensor{id='sensor_1', ts=5, vc=null}"}


def test_jdbc_append_retries_a_failed_write(spark, monkeypatch):
    calls = []

    def flaky(self, url, table, mode=None, properties=None):
        calls.append(properties["batchsize"])
        if len(calls) < 3:
            raise RuntimeError("connection reset")

    monkeypatch.setattr(DataFrameWriter, "jdbc", flaky)
    df = spark.createDataFrame([("sensor_1", 1, 1)], "id string, ts long, vc int")
    jdbc_sink.append(df, "jdbc:example://db", "ws", retries=3, backoff_seconds=0)
    assert calls == ["100", "100", "100"]
