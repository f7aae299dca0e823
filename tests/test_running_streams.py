"""Streams that count on from stored totals: any cut and any restart gives the same rows."""

import pytest

from rivulet.operators import textfeed
from rivulet.plans import live
from rivulet.sources.tables import TABLE_SCHEMAS, read_table
from rivulet.streaming import word_count
from rivulet.streaming.batches import read_all_batches
from rivulet.streaming.bucketed import BucketedTable
from tests.test_streaming import Feeder, _run


def rows(df, *columns):
    return sorted(str(tuple(r)) for r in df.select(*columns).collect())


@pytest.mark.parametrize("parts", [2, 3])
def test_word_counts_run_on_after_a_restart(spark, data_root, tmp_path, parts):
    lines = read_table(spark, f"{data_root}/odd", "text_lines")
    feed = Feeder(spark, lines.toPandas(), str(tmp_path / "feed"), parts, TABLE_SCHEMAS["text_lines"])
    totals, out = BucketedTable(spark, str(tmp_path / "totals"), "word", 4), str(tmp_path / "out")
    for _ in range(parts):
        feed.release(1)
        _run(word_count.start_updates(feed.stream(), totals, out, str(tmp_path / "ck")))
    columns = ("seq", "pos", "word", "count")
    expected = rows(textfeed.running_word_counts(lines), *columns)
    assert rows(read_all_batches(spark, out), *columns) == expected
    assert rows(totals.read(), "word", "count") == rows(textfeed.word_count(lines), "word", "count")
    _run(word_count.start_updates(feed.stream(), totals, out, str(tmp_path / "again")))  # all batches run a second time
    assert rows(read_all_batches(spark, out), *columns) == expected


GUESSED = ("seq", "received", "uid", "username", "failures", "first_failure")
