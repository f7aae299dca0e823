"""Streams that keep windows and tables up to date: any cut, order or restart gives the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rivulet.operators import changefeed, history, readings, windows
from rivulet.plans import live, schedules, sensors_sql
from rivulet.sources.tables import TABLE_SCHEMAS, read_table, stream_table
from rivulet.streaming import changes as schanges
from rivulet.streaming import live_windows
from rivulet.streaming.bucketed import BucketedTable
from rivulet.streaming.readings import start_latest_levels
from tests.conftest import assert_same_rows, duck
from tests.test_streaming import Feeder, _run

ITEM = ("sid", "uid", "title", "completed")


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_windows_equal_those_of_the_table(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    got = live.live_arrival_windows(spark, folder)
    assert_same_rows(got, duck(folder, sensors_sql.ARRIVAL_WINDOW_REDUCE_SQL), ["window_start", "window_end", "id", "last_arrival", "vc", "row_count"])


@pytest.mark.parametrize("parts", [3, 5])
def test_live_windows_close_once_however_the_stream_is_cut(spark, tmp_path, parts):
    # Eight readings a window, so that every cut falls inside one.
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([(i, None if i % 8 == 0 else f"s{i % 3}", i, i % 7 or None, 1, start + dt.timedelta(seconds=i * 1.25)) for i in range(60)], TABLE_SCHEMAS["readings"])
    feed = Feeder(spark, table.toPandas().astype({"vc": "Int32"}).astype(object).where(lambda d: d.notna(), None), str(tmp_path / "feed"), parts, TABLE_SCHEMAS["readings"])
    clock, out, ck = (str(tmp_path / name) for name in ("clock", "out", "ck"))
    live_windows.open_clock(spark, clock)
    for _ in range(parts):  # a restart after every part
        feed.release(1)
        _run(live_windows.start(feed.stream(), clock, out, ck))
    expected = windows.window_reduce(table)
    assert rows(live_windows.finished(spark, out)) == rows(expected.filter("row_count = 8").filter(F.col("window_end") <= start + dt.timedelta(seconds=59 * 1.25)))
    live_windows.end_input(spark, clock)
    for _ in range(2):  # nothing comes out again
        _run(live_windows.start(feed.stream(), clock, out, ck))
        assert rows(live_windows.finished(spark, out)) == rows(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_levels_equal_sql(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    assert_same_rows(live.current_sensor_levels(spark, folder), duck(folder, sensors_sql.CURRENT_SENSOR_LEVELS_SQL), ["id", "ts", "vc", "seq", "gateway_id", "arrival"])


def test_levels_depend_on_neither_order_nor_repetition(spark, data_root, tmp_path):
    table = read_table(spark, f"{data_root}/sf0.001", "readings")
    shuffled = table.toPandas().sample(frac=1, random_state=3).reset_index(drop=True)
    shuffled["real"], shuffled["seq"] = shuffled["seq"], range(len(shuffled))  # the feeder orders parts by seq
    levels, ck = BucketedTable(spark, str(tmp_path / "levels"), "id", 8), str(tmp_path / "ck")
    schema = StructType([*TABLE_SCHEMAS["readings"], StructField("real", LongType())])
    feed = Feeder(spark, shuffled.astype({"ts": "Int64", "vc": "Int64"}).astype(object).where(lambda d: d.notna(), None), str(tmp_path / "feed"), 4, schema)
    stream = lambda: feed.stream().withColumn("seq", F.col("real")).drop("real")
    for _ in range(2):
        feed.release(2)
        _run(start_latest_levels(stream(), levels, ck))
    expected = rows(readings.latest_levels(readings.clean_readings(table)[0]))
    assert rows(levels.read()) == expected
    _run(start_latest_levels(stream(), levels, str(tmp_path / "again")))  # all batches come a second time
    assert rows(levels.read()) == expected


def test_a_batch_writes_only_the_buckets_of_its_keys(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "k", 16)
    keep_new = lambda old, new: old.join(new, "k", "left_anti").unionByName(new)
    table.write(spark.range(200).select(F.col("id").alias("k"), F.lit("old").alias("v")), -1)
    before = {r["bucket"]: r["folder"] for r in table._current(None)}
    table.merge(0, spark.createDataFrame([(7, "new")], "k long, v string"), keep_new)
    after = {r["bucket"]: r["folder"] for r in table._current(None)}
    assert sum(before[b] != after[b] for b in before) == 1
    assert {r["k"]: r["v"] for r in table.read().collect()} == {i: "new" if i == 7 else "old" for i in range(200)}
    table.merge(1, spark.createDataFrame([(7, "gone")], "k long, v string"), lambda old, new: old.filter("false"))
    assert table.read().filter("k = 7").count() == 0
    assert {r["v"] for r in table.read(before=1).filter("k = 7").collect()} == {"new"}
    with pytest.raises(ValueError):
        BucketedTable(spark, str(tmp_path / "t"), "k", 4).read()


def test_a_table_of_part_files_can_be_streamed(spark, data_root, tmp_path):
    table = read_table(spark, f"{data_root}/sf0.001", "readings")
    table.repartition(3).write.parquet(str(tmp_path / "in" / "readings.parquet"))
    _run(stream_table(spark, str(tmp_path / "in"), "readings").writeStream.format("parquet")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(str(tmp_path / "out")))
    assert spark.read.parquet(str(tmp_path / "out")).count() == table.count()


def replayed_versions(items, changes):
    """The history by applying one change after the other."""
    versions, top = {r["sid"]: [[1, r["uid"], r["title"], r["completed"], None, None]] for r in items}, max([r["sid"] for r in items], default=0)
    for c in sorted(changes, key=lambda c: c["seq"]):
        op, sid, given = c["op"], c["sid"], [c["uid"], c["title"], c["completed"]]
        now = versions.get(sid, [[None] * 5 + ["closed"]])[-1]
        present = now[5] is None
        if op in ("insert", "insert_selective"):
            if sid is None or not present:
                sid = top + 1 if sid is None else sid
                top = max(top, sid)
                past = versions.setdefault(sid, [])
                past.append([len(past) + 1, *given, c["changed_at"], None])
        elif op == "delete" and sid is not None and present:
            now[5] = c["changed_at"]
        elif op in ("update", "update_selective") and sid is not None and present:
            after = [old if op == "update_selective" and new is None else new for old, new in zip(now[1:4], given)]
            if after != now[1:4]:
                now[5] = c["changed_at"]
                versions[sid].append([now[0] + 1, *after, c["changed_at"], None])
    return sorted(str((sid, *v)) for sid, past in versions.items() for v in past)


def version_rows(df):
    return sorted(str(tuple(r)) for r in df.select("sid", "version", "uid", "title", "completed", "valid_from", "valid_to").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_replay(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    items, changes = read_table(spark, folder, "schedules"), read_table(spark, folder, "schedule_changes")
    found = schedules.schedule_version_history(spark, folder).checkpoint()
    assert version_rows(found) == replayed_versions(items.collect(), changes.collect())
    assert rows(history.current_rows(found).select(*ITEM)) == rows(changefeed.apply_changes(items, changes).snapshot.select(*ITEM))


def test_history_grows_batch_by_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    items, changes = read_table(spark, folder, "schedules"), read_table(spark, folder, "schedule_changes")
    start_table, out, ck = (str(tmp_path / name) for name in ("start", "out", "ck"))
    items.write.parquet(start_table)
    feed = Feeder(spark, changes.toPandas(), str(tmp_path / "feed"), 3, TABLE_SCHEMAS["schedule_changes"])
    for parts in (2, 1):
        feed.release(parts)
        _run(schanges.start(spark, start_table, feed.stream(), out, ck, keep_history=True, buckets=4))
    assert version_rows(schanges.version_history(spark, out, buckets=4)) == replayed_versions(items.collect(), changes.collect())
    assert rows(schanges.latest_snapshot(spark, out, buckets=4).select(*ITEM)) == rows(changefeed.apply_changes(items, changes).snapshot.select(*ITEM))
