"""Database tables over JDBC, read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple:
    """(min, max) of ``key``, asked of the database itself (one small query)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def range_predicates(key: str, lo: int, hi: int, partitions: int) -> list[str]:
    """WHERE clauses that split [lo, hi] into ``partitions`` ranges covering every row once.

    The first range also takes null keys and everything below ``lo``, the last everything
    from its start up, so rows written after the bounds were read are not lost.
    """
    partitions = max(1, min(partitions, hi - lo + 1))
    step = (hi - lo + 1) / partitions
    cuts = [lo + int(round(i * step)) for i in range(1, partitions)]
    preds = []
    lower = None
    for cut in cuts + [None]:
        parts = []
        if lower is not None:
            parts.append(f"{key} >= {lower}")
        if cut is not None:
            parts.append(f"{key} < {cut}")
        clause = " AND ".join(parts) if parts else "1 = 1"
        if lower is None:
            clause = f"({clause}) OR {key} IS NULL"
        preds.append(clause)
        lower = cut
    return preds


def scan_table(spark: SparkSession, url: str, table: str, key: str, partitions: int = 8,
               properties: dict | None = None, bounds: tuple | None = None) -> DataFrame:
    """Read ``table`` with one task per key range of ``key``.

    The ranges cover every key (and null keys) exactly once, so the result is the table
    as a set of rows whatever ``partitions`` is.
    """
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, key, properties)
    props = properties or {}
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, predicates=range_predicates(key, int(lo), int(hi), partitions),
                           properties=props)


def typed(df: DataFrame, schema) -> DataFrame:
    """Cast the columns read from a database to the declared schema (names matched case-insensitively)."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
