"""Publish rows to a message topic (Kafka protocol) as string records.

Delivery is at least once: a failed task or batch is written again. Every record carries
a key (here the row's ``seq``), so a reader keeps one record per key
(:func:`rivulet.sources.topic.dedupe_by_key`) and sees each row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery


def as_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """The ``key`` and ``value`` string columns a topic writer expects."""
    return df.select(key.cast("string").alias("key"), value.cast("string").alias("value"))


def write_topic(records: DataFrame, servers: str, topic: str, extra: dict | None = None) -> None:
    """Write a batch of ``key, value`` records to ``topic``."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    opts.update(extra or {})
    records.write.format("kafka").options(**opts).save()


def stream_to_topic(records: DataFrame, servers: str, topic: str, checkpoint: str,
                    extra: dict | None = None) -> StreamingQuery:
    """Stream ``key, value`` records to ``topic``; offsets read so far live in ``checkpoint``."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}
    opts.update(extra or {})
    return records.writeStream.format("kafka").options(**opts).start()
