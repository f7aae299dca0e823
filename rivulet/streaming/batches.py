"""Helpers for micro-batch jobs that keep their own state next to their output.

A ``foreachBatch`` job writes batch ``n``'s output and state, reading the state of batch
``n - 1``. Nothing is ever overwritten or deleted: every attempt writes a fresh folder
``<root>/batch=<n>/attempt=<id>`` and then appends one row (batch, attempt) to
``<root>/_commits``. Readers use committed attempts only, so files of an attempt that
failed half-way are never read. A batch run again after a failure computes the same rows
from the same input and state, so whichever committed attempt a reader picks is the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "batch long, attempt string"


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def attempt_path(root: str, batch_id: int, attempt: str) -> str:
    return f"{root.rstrip('/')}/batch={int(batch_id)}/attempt={attempt}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as a new attempt of ``batch_id`` under ``root`` and record the commit."""
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(attempt_path(root, batch_id, attempt))
    df.sparkSession.createDataFrame([(int(batch_id), attempt)], COMMIT_SCHEMA) \
        .write.mode("append").parquet(_commits(root))


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The small table at ``path``, empty when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _committed(spark: SparkSession, root: str) -> DataFrame:
    """``batch, attempt``: the attempt to read of every committed batch."""
    return read_log(spark, _commits(root), COMMIT_SCHEMA).groupBy("batch").agg(F.min("attempt").alias("attempt"))


def last_batch(spark: SparkSession, root: str) -> int | None:
    return _committed(spark, root).agg(F.max("batch")).first()[0]


def read_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The committed output of ``batch_id`` under ``root``, or None if there is none."""
    chosen = _committed(spark, root).filter(F.col("batch") == batch_id).first()
    return spark.read.parquet(attempt_path(root, batch_id, chosen["attempt"])) if chosen else None


def previous_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` left under ``root``; None for the first batch only.

    A later batch without it raises, since starting afresh would lose all earlier batches.
    """
    if batch_id == 0:
        return None
    found = read_batch(spark, root, batch_id - 1)
    if found is None:
        raise FileNotFoundError(f"batch {batch_id} needs what batch {batch_id - 1} wrote under {root}, and it is missing")
    return found


def read_all_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Every committed batch under ``root`` as one table, with a ``batch`` column."""
    done = _committed(spark, root).orderBy("batch").collect()  # one small row per batch
    if not done:
        return None
    paths = [attempt_path(root, r["batch"], r["attempt"]) for r in done]
    # One read of all committed folders; the batch number comes from the folder names.
    out = spark.read.option("basePath", root.rstrip("/")).parquet(*paths)
    return out.withColumn("batch", F.col("batch").cast("long")).drop("attempt")
