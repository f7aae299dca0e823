"""The blocked running aggregate must equal a plain ordered window, for any block width."""

import random
import re

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators.lookup import spread_lookup
from rivulet.operators.scan import block_of, choose_block_width, running


def _frame(spark, n=500, keys=("a", "b", None, "c")):
    rnd = random.Random(7)
    rows = []
    seq = 0
    for _ in range(n):
        seq += rnd.choice([1, 1, 2, 17])
        key = rnd.choice(keys)
        # a hot key: about half of all rows
        if rnd.random() < 0.5:
            key = "a"
        val = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append((seq, key, val))
    return spark.createDataFrame(rows, "seq long, k string, v int")


def test_global_running_max_and_sum_match_window(spark):
    df = _frame(spark)
    for width in (1, 7, 64, 10_000):
        got = running(df, "seq", {"mx": ("max", F.col("v")), "sm": ("sum", F.col("v"))},
                      inclusive=False, block_width=width).orderBy("seq").toPandas()
        w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        exp = df.select("seq", F.max("v").over(w).alias("mx"), F.sum("v").over(w).alias("sm")).orderBy("seq").toPandas()
        pd.testing.assert_series_equal(got["mx"], exp["mx"], check_dtype=False)
        pd.testing.assert_series_equal(got["sm"], exp["sm"], check_dtype=False)


@pytest.mark.parametrize("width,block_rows", [(3, 1), (50, 1), (7, 100), (None, 40), (None, 1 << 20)])
def test_keyed_running_sum_matches_window_with_null_key(spark, width, block_rows):
    df = _frame(spark)
    got = running(df, "seq", {"sm": ("sum", F.col("v")), "last": ("max", F.struct("seq", "v"))},
                  keys=["k"], block_width=width, block_rows=block_rows).orderBy("seq").toPandas()
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("seq", F.sum("v").over(w).alias("sm"),
                    F.max(F.struct("seq", "v")).over(w).alias("last")).orderBy("seq").toPandas()
    pd.testing.assert_series_equal(got["sm"], exp["sm"], check_dtype=False)
    assert [tuple(x) for x in got["last"]] == [tuple(x) for x in exp["last"]]


def test_automatic_width(spark):
    df = _frame(spark, n=50)
    got = running(df, "seq", {"mx": ("max", F.col("v"))}).orderBy("seq").toPandas()
    exp = df.select("seq", F.max("v").over(Window.orderBy("seq")).alias("mx")).orderBy("seq").toPandas()
    pd.testing.assert_series_equal(got["mx"], exp["mx"], check_dtype=False)


@pytest.mark.parametrize("width,block_rows", [(5, 1), (None, 30), (None, 1 << 20)])
def test_last_and_first_keep_written_nulls(spark, width, block_rows):
    rnd = random.Random(11)
    rows, seq = [], 0
    for _ in range(300):
        seq += rnd.choice([1, 3])
        writes = rnd.random() < 0.4
        rows.append((seq, rnd.choice(["a", "a", "b"]), writes, None if rnd.random() < 0.3 else rnd.randint(0, 9)))
    df = spark.createDataFrame(rows, "seq long, k string, writes boolean, v int")
    got = running(df, "seq", {"lw": ("last", F.col("v"), F.when(F.col("writes"), F.col("seq"))),
                              "fw": ("first", F.col("v"), F.when(F.col("writes"), F.col("seq")))},
                  keys=["k"], inclusive=False, block_width=width, block_rows=block_rows).orderBy("seq").collect()
    state = {}
    for r, (seq_, k, writes, v) in zip(got, rows):
        last, first = state.get(k, (None, None))
        assert (r.lw_at, r.lw) == ((last[0], last[1]) if last else (None, None))
        assert (r.fw_at, r.fw) == ((first[0], first[1]) if first else (None, None))
        if writes:
            state[k] = ((seq_, v), first or (seq_, v))


@pytest.mark.parametrize("width,block_rows", [(3, 1), (50, 1), (None, 40), (None, 1 << 20)])
def test_next_is_the_first_later_value(spark, width, block_rows):
    df = _frame(spark)
    got = running(df, "seq", {"later": ("next", "v"), "sm": ("sum", F.col("v"))}, keys=["k"], block_width=width, block_rows=block_rows).orderBy("seq").collect()
    later = {}
    for r in reversed(got):
        assert r["later"] == later.get(r["k"])
        if r["v"] is not None:
            later[r["k"]] = r["v"]


def test_keys_are_shuffled_once_and_keep_their_place(spark):
    df = _frame(spark).select("k", "seq", "v")
    got = running(df, "seq", {"sm": ("sum", F.col("v"))}, keys=["k"], block_width=50)
    assert got.columns == ["k", "seq", "v", "sm"]
    assert got.groupBy("k").count().exceptAll(df.groupBy("k").count()).isEmpty()
    shuffled = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if " AS __key" in line]
    assert shuffled and not any(re.search(r"\bk#", re.sub(r"struct\(k, k#\d+\)", "", line)) for line in shuffled)


def test_blocks_follow_rows_not_the_span(spark):
    for scale in (1, 1_000_000):  # the same rows in seconds and in microseconds
        df = spark.range(1000).select((F.col("id") * scale).alias("at"))
        width, origin = choose_block_width(df, "at", block_rows=100, spread=False)
        assert df.select(block_of("at", width, origin)).distinct().count() == 10


def test_hot_and_null_keys_are_cut_without_limit_or_forced_broadcast(spark):
    df = _frame(spark)
    plan = running(df, "seq", {"sm": ("sum", F.col("v"))}, keys=["k"], block_rows=20)._jdf.queryExecution().logical().toString()
    assert "Limit" not in plan and "Hint" not in plan


def test_a_busy_key_is_looked_up_by_several_tasks(spark):
    rows = spark.range(2000).select(F.col("id").alias("seq"), F.when(F.col("id") % 50 == 0, None).when(F.col("id") % 9 == 0, "b").otherwise("a").alias("k"))
    table = spark.createDataFrame([("a", 1), (None, 2)], "k string, found int")
    joined = spread_lookup(rows, table, ["k"], "seq")
    assert {(r["k"], r["found"]) for r in joined.distinct().collect()} == {("a", 1), ("b", None), (None, 2)}
    assert joined.count() == 2000
    dealt = rows.repartition(8, F.pmod(F.xxhash64("seq"), F.lit(32)), "k").filter("k = 'a'").select(F.spark_partition_id()).distinct()
    assert dealt.count() > 4


@pytest.mark.parametrize("far_off", [[], [10**15], [-(10**12), 10**15]])
def test_a_far_off_value_leaves_the_other_blocks_even(spark, far_off):
    df = spark.range(20_000).select(F.col("id").alias("at")).union(spark.createDataFrame([(v,) for v in far_off], "at long"))
    width, origin = choose_block_width(df, "at", block_rows=1000, spread=False)
    sizes = [r["count"] for r in df.groupBy(block_of("at", width, origin).alias("b")).count().collect()]
    assert max(sizes) < 1100 and len(sizes) <= 22 + len(far_off)
    summed = running(df, "at", {"n": ("sum", F.lit(1))}, block_rows=1000)
    assert [r["n"] for r in summed.orderBy("at").collect()] == list(range(1, 20_001 + len(far_off)))
