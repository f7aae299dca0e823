"""Small hand-made cases for rules that a whole table rarely exercises. All names and bodies are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from rivulet.functions.text import utc_text
from rivulet.operators import  readings, textfeed


def test_utc_text_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        seconds = [1762061400, 1762065000, -1]  # either side of the end of summer time, and before 1970
        df = spark.createDataFrame([(s,) for s in seconds], "s long").select(utc_text(F.timestamp_seconds("s")).alias("t"))
        assert [r["t"] for r in df.collect()] == ["2025-11-02 05:30:00.000", "2025-11-02 06:30:00.000", "1969-12-31 23:59:59.000"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_running_word_counts_follow_the_feed(spark):
    lines = [(1, "a b a"), (4, None), (5, ""), (9, "b  a")]
    seen, expected = Counter(), []
    for seq, line in lines:
        for pos, word in enumerate(line.split(" ")) if line is not None else ():
            seen[word] += 1
            expected.append((word, seen[word]))
    got = textfeed.running_word_counts(spark.createDataFrame(lines, "seq long, value string")).orderBy("seq", "pos").collect()
    assert [(r["word"], r["count"]) for r in got if r["word"]] == [e for e in expected if e[0]]


def test_late_rows_of_the_interval_join_equal_a_replay(spark, sf_dir):
    from rivulet.plans import sensors
    from rivulet.sources.tables import read_table

    left = [(r["arrival"], 0, r["seq"], r["ts"]) for r in read_table(spark, sf_dir, "readings").filter("ts is not null").select("arrival", "seq", "ts").collect()]
    right = [(r["arrival"], 1, r["seq"], r["ts"]) for r in read_table(spark, sf_dir, "adjustments").filter("ts is not null").select("arrival", "seq", "ts").collect()]
    latest, late = [None, None], set()
    for _, side, seq, ts in sorted(left + right):
        if None not in latest and ts < min(latest) - 3:
            late.add((("left", "right")[side], seq))
        latest[side] = ts if latest[side] is None else max(latest[side], ts)
    assert {(r["side"], r["seq"]) for r in sensors.interval_join_late_rows(spark, sf_dir).collect()} == late
