"""Writing table snapshots and quarantine tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a table snapshot to a new path; never overwrites (the input may live nearby).

    ``partitions`` optionally sets the number of files by hash of the rows.
    """
    if partitions:
        df = df.repartition(partitions)
    df.write.mode("errorifexists").parquet(path)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Write rejected rows (with their ``seq`` and ``reason``) for later repair."""
    rejects.write.mode("errorifexists").parquet(path)
