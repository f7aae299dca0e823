"""Stream forms equal their table forms, across batch boundaries and a restart halfway."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from rivulet.operators import changefeed, lateness, readings, textfeed, windows
from rivulet.sources.tables import TABLE_SCHEMAS, read_table
from rivulet.sources.text import stream_text_lines
from rivulet.streaming import accounts as sacc
from rivulet.streaming import changes as schanges
from rivulet.streaming import joins as sjoins
from rivulet.streaming import lateness as slate
from rivulet.streaming import readings as sread
from rivulet.streaming import running_sum, word_count
from rivulet.sinks import files
from rivulet.streaming.batches import previous_batch, read_all_batches, write_batch


def _parts(pdf: pd.DataFrame, n: int):
    pdf = pdf.sort_values("seq").reset_index(drop=True)
    size = -(-len(pdf) // n)
    return [pdf.iloc[i:i + size] for i in range(0, len(pdf), size)]


def _write_parquet_parts(spark, pdf, folder, n, schema):
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, part in enumerate(_parts(pdf, n)):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        spark.createDataFrame(part, schema).coalesce(1).write.mode("overwrite").parquet(path + ".dir")
        paths.append(path)
    return paths


class Feeder:
    """Moves ordered parts into a watched folder, oldest first, with increasing file times."""

    def __init__(self, spark, pdf, root, n, schema):
        self.spark, self.root, self.schema = spark, root, schema
        self.staged = os.path.join(root, "staged")
        self.live = os.path.join(root, "live")
        os.makedirs(self.live, exist_ok=True)
        self.parts = _parts(pdf, n)
        self.next = 0

    def release(self, count):
        for _ in range(count):
            if self.next >= len(self.parts):
                return
            part = self.parts[self.next]
            out = os.path.join(self.root, f"tmp-{self.next}")
            self.spark.createDataFrame(part, self.schema).coalesce(1).write.parquet(out)
            for name in os.listdir(out):
                if name.endswith(".parquet"):
                    dest = os.path.join(self.live, f"p{self.next:05d}.parquet")
                    os.link(os.path.join(out, name), dest)
                    os.utime(dest, (1_000_000 + self.next, 1_000_000 + self.next))
            self.next += 1

    def stream(self):
        return (self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1)
                .parquet(self.live))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_word_count_stream_restarts_without_double_counting(spark, small, tmp_path):
    lines = read_table(spark, small, "text_lines").toPandas().sort_values("seq")
    values = [v for v in lines["value"] if v is not None and "\n" not in v]
    src = tmp_path / "text"
    src.mkdir()
    chunks = [values[i::4] for i in range(4)]

    def drop(i):
        p = src / f"f{i}.txt"
        p.write_text("".join(v + "\n" for v in chunks[i]), encoding="utf-8")
        os.utime(p, (1_000_000 + i, 1_000_000 + i))

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    drop(0), drop(1)
    _run(word_count.start(stream_text_lines(spark, str(src), 1), out, ck))
    drop(2), drop(3)
    _run(word_count.start(stream_text_lines(spark, str(src), 1), out, ck))
    got = {r.word: r["count"] for r in word_count.latest_counts(spark, out).collect()}
    table = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    expected = {r.word: r["count"] for r in textfeed.word_count(table).collect()}
    assert got == expected


def test_running_sum_stream_equals_table(spark, small, tmp_path):
    pdf = read_table(spark, small, "readings").toPandas()
    feed = Feeder(spark, pdf, str(tmp_path / "feed"), 6, TABLE_SCHEMAS["readings"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        q = running_sum.running_sum(feed.stream()).writeStream.format("parquet").option("checkpointLocation", ck) \
            .trigger(availableNow=True).start(out)
        _run(q)

    feed.release(3)
    run()
    feed.release(3)
    run()
    got = {r.seq: (r.id, r.ts, r.vc) for r in spark.read.parquet(out).collect()}
    expected = {r.seq: (r.id, r.ts, r.vc) for r in readings.keyed_running_sum(spark.createDataFrame(pdf, TABLE_SCHEMAS["readings"])).collect()}
    assert got == expected


def test_running_sum_stream_keeps_every_digit_after_a_null(spark, tmp_path):
    big, schema = 2 ** 53 + 1, "seq long, id string, ts long, vc long"
    rows = [(0, "a", None, None), (1, "a", 5, big), (2, "a", 6, None), (3, "a", 7, 2), (4, "b", big, 1)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    _run(running_sum.running_sum(stream).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck"))
         .trigger(availableNow=True).start(out))
    got = {r.seq: (r.ts, r.vc) for r in spark.read.parquet(out).collect()}
    assert got == {0: (None, None), 1: (None, big), 2: (None, big), 3: (None, big + 2), 4: (big, 1)}


def test_lateness_stream_equals_table(spark, small, tmp_path):
    pdf = read_table(spark, small, "readings").toPandas()
    feed = Feeder(spark, pdf, str(tmp_path / "feed"), 5, TABLE_SCHEMAS["readings"])
    out, state, ck = str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "ck")
    feed.release(2)
    _run(slate.start(feed.stream(), out, state, ck))
    feed.release(3)
    _run(slate.start(feed.stream(), out, state, ck))
    got = {r.seq: r["class"] for r in read_all_batches(spark, out).collect()}
    table = spark.createDataFrame(pdf, TABLE_SCHEMAS["readings"])
    expected = {r.seq: r["class"] for r in lateness.classify(table).collect()}
    assert got == expected


def test_change_feed_stream_and_daily_resume(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    items, changes = read_table(spark, folder, "schedules"), read_table(spark, folder, "schedule_changes")
    start_table = str(tmp_path / "start")
    items.write.parquet(start_table)
    feed = Feeder(spark, changes.toPandas(), str(tmp_path / "feed"), 4, TABLE_SCHEMAS["schedule_changes"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed.release(2)
    _run(schanges.start(spark, start_table, feed.stream(), out, ck))
    feed.release(2)
    _run(schanges.start(spark, start_table, feed.stream(), out, ck))
    expected = {tuple(r) for r in changefeed.apply_changes(items, changes).snapshot.collect()}
    assert {tuple(r) for r in schanges.latest_snapshot(spark, out).select("sid", "uid", "title", "completed").collect()} == expected

    days_out = str(tmp_path / "days")
    cut = changes.agg(F.min("changed_at")).first()[0]
    early = changes.filter(F.col("changed_at") < F.lit(cut) + F.expr("INTERVAL 10 DAYS"))
    schanges.write_daily_snapshots(spark, items, early, days_out)
    report = schanges.write_daily_snapshots(spark, items, changes, days_out)
    got = {r.day: (r.items, r.done, r.rejected) for r in report.collect()}
    want = {r.day: (r.items, r.done, r.rejected) for r in changefeed.daily_report(items, changes).collect()}
    assert got == want
    last_day = max(got)
    last = spark.read.parquet(f"{days_out}/snapshots").filter(F.col("day") == F.lit(last_day.isoformat()))
    assert {tuple(r) for r in last.select("sid", "uid", "title", "completed").collect()} == expected


def test_only_the_first_batch_may_start_without_state(spark, tmp_path):
    root = str(tmp_path / "state")
    assert previous_batch(spark, root, 0) is None
    with pytest.raises(FileNotFoundError):
        previous_batch(spark, root, 1)
    write_batch(spark.range(3), root, 0)
    assert previous_batch(spark, root, 1).count() == 3
    with pytest.raises(FileNotFoundError):
        previous_batch(spark, root, 2)


def test_clean_stream_and_unbounded_join_stream(spark, small, tmp_path):
    pdf = read_table(spark, small, "readings").toPandas()
    feed = Feeder(spark, pdf, str(tmp_path / "feed"), 3, TABLE_SCHEMAS["readings"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed.release(3)
    _run(sread.start_clean(feed.stream(), out, ck))
    kept, rejects = readings.clean_readings(spark.createDataFrame(pdf, TABLE_SCHEMAS["readings"]))
    assert {tuple(r) for r in read_all_batches(spark, f"{out}/kept").drop("batch").collect()} == {tuple(r) for r in kept.collect()}
    assert read_all_batches(spark, f"{out}/rejects").count() == rejects.count()

    acc = read_table(spark, small, "accounts").toPandas()
    items = read_table(spark, small, "schedules").toPandas()
    fa = Feeder(spark, acc.rename(columns={"uid": "seq"}).assign(uid=acc["uid"]), str(tmp_path / "fa"), 2,
                "seq long, username string, user_pwd string, uid long")
    fi = Feeder(spark, items.assign(seq=items["sid"]), str(tmp_path / "fi"), 2,
                "sid long, uid long, title string, completed int, seq long")
    fa.release(1)
    fi.release(2)
    jout, jck = str(tmp_path / "jout"), str(tmp_path / "jck")

    def run():
        q = sjoins.unbounded_join(fa.stream(), fi.stream()).writeStream.format("parquet") \
            .option("checkpointLocation", jck).trigger(availableNow=True).start(jout)
        _run(q)

    run()
    fa.release(1)
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(jout).collect())
    a = read_table(spark, small, "accounts")
    s = read_table(spark, small, "schedules")
    want = sorted(tuple(r) for r in sjoins.unbounded_join(a, s).collect())
    assert got == want


def test_hourly_file_sink_exactly_once(spark, small, tmp_path):
    from rivulet.functions.render import sensor_text
    pdf = read_table(spark, small, "readings").toPandas()
    feed = Feeder(spark, pdf, str(tmp_path / "feed"), 3, TABLE_SCHEMAS["readings"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed.release(2)
    def lines():
        return feed.stream().select(sensor_text().alias("value"))

    _run(files.write_hourly_text(lines(), out, ck, max_records_per_file=500))
    feed.release(1)
    _run(files.write_hourly_text(lines(), out, ck, max_records_per_file=500))
    _run(files.write_hourly_text(lines(), out, ck, max_records_per_file=500))
    back = files.read_hourly_text(spark, out)
    assert back.count() == len(pdf)
    table = spark.createDataFrame(pdf, TABLE_SCHEMAS["readings"]).select(sensor_text().alias("value"))
    assert sorted(r.value for r in back.collect()) == sorted(r.value for r in table.collect())
    assert all(len(r.bucket) == 13 for r in back.select("bucket").distinct().collect())


def test_late_windows_stream_equals_table(spark, small, tmp_path):
    from rivulet.streaming import windows as swin

    pdf = read_table(spark, small, "readings").toPandas()
    feed = Feeder(spark, pdf, str(tmp_path / "feed"), 5, TABLE_SCHEMAS["readings"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed.release(2)
    _run(swin.start(spark, feed.stream(), out, ck))
    feed.release(3)
    _run(swin.start(spark, feed.stream(), out, ck))
    got = sorted(tuple(r) for r in swin.final_emissions(spark, out).collect())
    table = spark.createDataFrame(pdf, TABLE_SCHEMAS["readings"])
    emissions, late = lateness.window_emissions(table)
    assert got == sorted(tuple(r) for r in emissions.collect())
    assert {r.seq for r in read_all_batches(spark, f"{out}/late").collect()} == {r.seq for r in late.collect()}


def test_interval_join_stream_equals_table(spark, data_root, tmp_path):
    from rivulet.operators.joins import interval_join_with_late

    folder = os.path.join(data_root, "sf0.01")
    left, right = read_table(spark, folder, "readings"), read_table(spark, folder, "adjustments")
    merged = sjoins.merge_sides(left, right).toPandas().sort_values(["arrival", "side", "seq"])
    merged["seq_order"] = range(len(merged))
    feed = Feeder(spark, merged.assign(seq_key=merged["seq"]).rename(columns={"seq": "orig"})
                  .rename(columns={"seq_order": "seq"}), str(tmp_path / "feed"), 4,
                  "side int, orig long, id string, ts long, vc int, v int, arrival timestamp, seq long, seq_key long")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def stream():
        return feed.stream().select("side", F.col("orig").alias("seq"), "id", "ts", "vc", "v", "arrival")

    feed.release(2)
    _run(sjoins.start_interval_join(spark, stream(), out, ck))
    feed.release(2)
    _run(sjoins.start_interval_join(spark, stream(), out, ck))
    table = interval_join_with_late(left, right)
    got = sorted((r.left_seq, r.right_seq) for r in read_all_batches(spark, f"{out}/pairs").collect())
    assert got == sorted((r.left_seq, r.right_seq) for r in table.pairs.collect())
    late = read_all_batches(spark, f"{out}/late")
    assert {r.seq for r in late.filter("side = 0").collect()} == {r.seq for r in table.late_left.collect()}
    assert {r.seq for r in late.filter("side = 1").collect()} == {r.seq for r in table.late_right.collect()}


def test_login_stream_and_closed_failure_windows(spark, tmp_path):
    import datetime as dt
    import hashlib
    import json

    acc = spark.createDataFrame([(1, "admin", hashlib.md5(b"secret").hexdigest())], "uid long, username string, user_pwd string")
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # made-up password guesses against the admin account, then one later request to move time on
    rows = [(i, t + dt.timedelta(minutes=i), "login", None, json.dumps({"username": "admin", "userPwd": f"g{i}"}))
            for i in range(6)]
    rows.append((99, t + dt.timedelta(hours=2), "login", None, json.dumps({"username": "admin", "userPwd": "secret"})))
    pdf = pd.DataFrame(rows, columns=["seq", "received", "action", "username_param", "body"])
    feed = Feeder(spark, pdf, str(tmp_path / "feed"), 2, TABLE_SCHEMAS["requests"])
    feed.release(2)
    out, ck = str(tmp_path / "answers"), str(tmp_path / "ck")
    q = sacc.login_answers(feed.stream(), acc).writeStream.format("parquet").option("checkpointLocation", ck) \
        .trigger(availableNow=True).start(out)
    _run(q)
    codes = sorted((r.seq, r.code) for r in spark.read.parquet(out).collect())
    assert codes == [(i, 503) for i in range(6)] + [(99, 200)]
    bursts_out, bursts_ck = str(tmp_path / "bursts"), str(tmp_path / "bck")
    q = sacc.failed_login_windows(feed.stream(), acc).writeStream.outputMode("append").format("parquet") \
        .option("checkpointLocation", bursts_ck).trigger(availableNow=True).start(bursts_out)
    _run(q)
    got = [(r.username, r.failures) for r in spark.read.parquet(bursts_out).collect()]
    assert got == [("admin", 6)]


def test_window_join_stream_equals_table(spark, data_root, tmp_path):
    from rivulet.operators.joins import window_join

    folder = os.path.join(data_root, "sf0.01")
    left, right = read_table(spark, folder, "readings"), read_table(spark, folder, "adjustments")
    fl = Feeder(spark, left.toPandas(), str(tmp_path / "fl"), 2, TABLE_SCHEMAS["readings"])
    fr = Feeder(spark, right.toPandas(), str(tmp_path / "fr"), 2, TABLE_SCHEMAS["adjustments"])
    fl.release(2)
    fr.release(2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = sjoins.window_join_stream(fl.stream(), fr.stream(), delay="100000 days").writeStream.format("parquet") \
        .option("checkpointLocation", ck).trigger(availableNow=True).start(out)
    _run(q)
    got = sorted((r.left_seq, r.right_seq) for r in spark.read.parquet(out).collect())
    assert got == sorted((r.left_seq, r.right_seq) for r in window_join(left, right).collect())


@pytest.mark.parametrize("windowed", [windows.window_reduce, windows.window_sum_text, windows.window_contents, windows.window_aggregate_report])
def test_arrival_windows_stream_equals_table(spark, small, tmp_path, windowed):
    table = read_table(spark, small, "readings")
    feed = Feeder(spark, table.toPandas(), str(tmp_path / "feed"), 4, TABLE_SCHEMAS["readings"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in range(2):  # the second run goes on from the first one's windows
        feed.release(2)
        _run(windowed(feed.stream().withWatermark("arrival", "0 seconds")).writeStream.format("parquet")
             .option("checkpointLocation", ck).trigger(availableNow=True).start(out))
    latest = table.agg(F.max("arrival")).first()[0]
    expected = windowed(table).filter(F.col("window_end") <= latest)  # the last window stays open
    assert sorted(map(str, spark.read.parquet(out).collect())) == sorted(map(str, expected.collect()))
