"""Word statistics over a text feed: counts, top-k and heavy hitters.

Counting is a ``groupBy`` on the token, aggregated partially in every task before the
shuffle, so a very frequent token costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import running
from rivulet.operators.transforms import tokenize


def tokens(lines: DataFrame, line: str = "value") -> DataFrame:
    """``seq, pos, token`` for every token of every non-null line."""
    return tokenize(lines.filter(F.col(line).isNotNull()), line)


def word_count(lines: DataFrame, line: str = "value", skip_empty: bool = False) -> DataFrame:
    """``word, count`` over all tokens; the empty token counts unless ``skip_empty``."""
    t = tokens(lines, line)
    if skip_empty:
        t = t.filter(F.col("token") != "")
    return t.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def running_word_counts(lines: DataFrame, line: str = "value") -> DataFrame:
    """``seq, pos, word, count``: at every token, how often it has occurred so far, itself included."""
    counted = running(tokens(lines, line), "seq", {"count": ("sum", F.lit(1).cast("long"))}, keys=["token"],
                      tiebreak=["pos"], bounds_from=lines.select("seq"))
    return counted.select("seq", "pos", F.col("token").alias("word"), "count")


def top_words(lines: DataFrame, k: int = 100, line: str = "value") -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ties by token in code-point order.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of k rows per
    task, so only ``k`` rows per task cross the network after the count.
    """
    counts = word_count(lines, line, skip_empty=True)
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def heavy_hitters(lines: DataFrame, share: float = 0.001, line: str = "value") -> DataFrame:
    """Tokens making up at least ``share`` of all non-empty tokens, with their counts.

    Counts are exact: the partial aggregation already bounds the shuffle to distinct
    tokens per task, and the total comes from a scalar subquery on the same counts.
    """
    counts = word_count(lines, line, skip_empty=True)
    total = counts.agg(F.sum("count").alias("t"))
    return counts.filter(F.col("count") >= total.scalar() * F.lit(share))
