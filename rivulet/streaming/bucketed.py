"""A keyed table that a stream keeps up to date without rewriting all of it.

Rows are dealt into buckets by their key. A batch reads the buckets of its keys, merges them
and writes them to a new folder; all other buckets stay where they are. A small index says
which folder holds the current state of each bucket. Files are never changed or removed, so a
reader sees whole buckets, and a batch that runs again after a failure starts from what the
batches before it left.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rivulet.streaming.batches import read_log

INDEX_SCHEMA = "batch long, bucket int, folder string, buckets int, columns string"
BUCKETS = 64
#: Batch number of what a table holds before its stream starts.
BEFORE_ALL = -1


class BucketedTable(NamedTuple):
    """The table under ``root``. ``buckets`` is fixed by the first write; choose it so that a bucket suits a task."""

    spark: SparkSession
    root: str
    key: str
    buckets: int = BUCKETS

    def bucket_of(self, key: Column | str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _current(self, before: int | None) -> list:
        """The index row that counts for each bucket: ``buckets`` rows at most."""
        index = read_log(self.spark, f"{self.root}/index", INDEX_SCHEMA)
        if before is not None:
            index = index.filter(F.col("batch") < before)
        rows = index.groupBy("bucket").agg(F.max(F.struct("batch", "folder", "buckets", "columns")).alias("at")).select("bucket", "at.*").collect()
        if any(r["buckets"] != self.buckets for r in rows):
            raise ValueError(f"{self.root} has {rows[0]['buckets']} buckets, not {self.buckets}")
        return rows

    def is_empty(self) -> bool:
        """Whether nothing was ever written."""
        return not self._current(None)

    def read(self, before: int | None = None, only: Iterable[int] | None = None, columns: StructType | None = None) -> DataFrame:
        """The rows that batches (those ``before`` a given one) left, of all buckets or some.

        ``columns`` describes the table in case nothing has been written yet.
        """
        rows = self._current(before)
        if not rows and columns is None:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        schema = StructType.fromJson(json.loads(rows[0]["columns"])) if rows else columns
        wanted = None if only is None else set(only)
        paths = [f"{r['folder']}/bucket={r['bucket']}" for r in rows if r["folder"] and (wanted is None or r["bucket"] in wanted)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets that hold ``keys`` (a column named like the table's key)."""
        return [r[0] for r in keys.select(self.bucket_of(self.key)).distinct().collect()]

    def write(self, rows: DataFrame, batch: int, only: Iterable[int] | None = None) -> None:
        """Make ``rows`` the whole content of the buckets ``only`` (of all by default)."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        dealt = rows.withColumn("bucket", self.bucket_of(self.key)).hint("rebalance", "bucket")
        dealt.write.partitionBy("bucket").parquet(folder)
        written = self.spark.read.schema(StructType([*rows.schema, StructField("bucket", IntegerType())])).parquet(folder)
        full = {r[0] for r in written.select("bucket").distinct().collect()}
        replaced = range(self.buckets) if only is None else only
        entries = [(batch, b, folder if b in full else None, self.buckets, rows.schema.json()) for b in replaced]
        self.spark.createDataFrame(entries, INDEX_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/index")

    def merge(self, batch: int, changes: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame], columns: StructType | None = None) -> None:
        """Replace the buckets that ``changes`` touch by ``merged(their rows, changes)``."""
        changes.persist()
        try:
            if only := self.touched(changes):
                self.write(merged(self.read(batch, only, columns), changes), batch, only)
        finally:
            changes.unpersist()
