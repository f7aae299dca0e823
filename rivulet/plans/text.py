"""Jobs over the ``text_lines`` feed of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import textfeed, transforms
from rivulet.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated token: seq, pos, token."""
    return textfeed.tokens(_lines(spark, folder))


def split_characters(spark: SparkSession, folder: str) -> DataFrame:
    """One row per Unicode code point: seq, pos, ch."""
    return transforms.characters(_lines(spark, folder).dropna(subset=["value"]))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of every token of the feed, the fixed point of the streaming word count."""
    return textfeed.word_count(_lines(spark, folder))


def running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The count of each token so far at every place where it occurs, as the stream shows it."""
    return textfeed.running_word_counts(_lines(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent non-empty tokens with their counts."""
    return textfeed.top_words(_lines(spark, folder), k=100)


def heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens making up at least a thousandth of all non-empty tokens."""
    return textfeed.heavy_hitters(_lines(spark, folder), share=0.001)
