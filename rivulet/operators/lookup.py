"""Lookup joins that stay balanced however often one key is looked up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32


def spread_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: Column | str,
                  salts: int = SALTS) -> DataFrame:
    """Left-join ``rows`` to ``lookup`` (one row per key) over ``salts`` parts per key.

    Every row goes to a part taken from ``spread_by`` and every lookup row is repeated once
    per part, so a key that holds a third of all rows is joined by many tasks. All keys
    follow the same rule. Null keys match each other. ``lookup`` may share no column names
    with ``rows`` except ``keys``.
    """
    salt = "_salt"
    left = rows.withColumn(salt, F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    right = lookup.select(*[F.col(k).alias(f"_lookup_{k}") for k in keys],
                          *[c for c in lookup.columns if c not in keys],
                          F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_lookup_salt"))
    matches = F.col(salt) == F.col("_lookup_salt")
    for k in keys:
        matches &= F.col(k).eqNullSafe(F.col(f"_lookup_{k}"))
    return left.join(right, matches, "left").drop(salt, "_lookup_salt", *[f"_lookup_{k}" for k in keys])


def shared_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` of many rows, one for each key, without copying any of them.

    The lookup is written to the shared checkpoint folder first. Both sides of the join are
    then plain shuffles, so Spark can split the part that a busy key makes large.
    """
    return rows.join(lookup.checkpoint(), keys, "left")
