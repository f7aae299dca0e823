"""The streaming word count: running count per token, updated as lines arrive.

State (one count per distinct token) lives in Spark's state store under the query's
checkpoint, so a restart continues the counts without counting a line twice. Each
micro-batch emits the tokens whose counts changed, with their new counts (update mode).
:func:`start_updates` emits a row for every occurrence instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.textfeed import running_word_counts, word_count
from rivulet.operators.transforms import tokenize
from rivulet.streaming.batches import read_all_batches, write_batch
from rivulet.streaming.bucketed import BucketedTable


def counts(lines: DataFrame, line: str = "value") -> DataFrame:
    """``word, count`` over a (streaming) DataFrame of lines."""
    toks = tokenize(lines.filter(F.col(line).isNotNull()), line, keep=())
    return toks.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def count_lines(word_counts: DataFrame) -> DataFrame:
    """The count updates as printable lines ``(word,count)``."""
    return word_counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))


def start(lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run the word count, writing each batch's updated counts under ``out_path/batch=<id>``.

    Each batch is written as a new committed attempt (see :mod:`rivulet.streaming.batches`),
    so a batch repeated after a failure never rewrites earlier files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    writer = counts(lines).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current count of every word: counts only grow, so the greatest one emitted."""
    return read_all_batches(spark, out_path).groupBy("word").agg(F.max("count").alias("count"))


def start_updates(lines: DataFrame, totals: BucketedTable, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every occurrence of a word with its count so far: ``seq, pos, word, count``.

    ``totals`` (key ``word``) keeps what earlier batches counted. Within a batch, the counts come
    from a scan in blocks, so no task holds all occurrences of a frequent word. Batches must
    follow ``seq``. One that runs again after a stop counts on from the same totals.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = word_count(batch).persist()
        try:
            before = totals.read(batch_id, totals.touched(fresh), fresh.schema).withColumnRenamed("count", "before")
            counted = running_word_counts(batch).join(before, "word", "left")
            write_batch(counted.select("seq", "pos", "word", (F.col("count") + F.coalesce("before", F.lit(0))).alias("count")), out_path, batch_id)
            totals.merge(batch_id, fresh, lambda old, new: old.unionByName(new).groupBy("word").agg(F.sum("count").alias("count")), fresh.schema)
        finally:
            fresh.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
