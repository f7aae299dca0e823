"""Total orders with positions, computed without a single-task window.

``row_number() OVER (ORDER BY ...)`` numbers a whole table in one task. Here the position
of a row ordered by (group ascending, nulls first; then ``within``) is

    rows in earlier groups  +  rank of the row inside its group,

where the first term comes from a running sum over the per-group counts and the second
from a keyed running count, both in blocks (:mod:`rivulet.operators.scan`). The group
offset rides along as one seed row per group inside the keyed running sum, so no join
against a hot group is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import running


def number_in_order(df: DataFrame, group: str, within: str, within_desc: bool = True,
                    name: str = "pos", block_width: int | None = None) -> DataFrame:
    """Add 1-based positions for the order (group asc nulls first, within asc/desc).

    ``group`` and ``within`` must be integer columns and ``within`` unique per group, so
    the order is total.
    """
    key = (-F.col(within)) if within_desc else F.col(within)
    rows = df.withColumn("__o", key).withColumn("__seed", F.lit(False))
    per_group = rows.groupBy(group).agg(F.count(F.lit(1)).alias("__n"), F.min("__o").alias("__first"))
    nulls = per_group.filter(F.col(group).isNull()).agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("z"))
    named = per_group.filter(F.col(group).isNotNull())
    offsets = running(named, group, {"__before": ("sum", F.col("__n"))}, inclusive=False,
                      bounds_from=df.select(group).filter(F.col(group).isNotNull()))
    offsets = offsets.withColumn("__offset", F.coalesce(F.col("__before"), F.lit(0)) + nulls.scalar())
    null_offset = per_group.filter(F.col(group).isNull()).withColumn("__offset", F.lit(0).cast("long"))
    seeds = offsets.select(group, "__first", "__offset").unionByName(null_offset.select(group, "__first", "__offset"))
    seed_rows = seeds.select(
        *[(F.col(group) if c == group else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in df.columns],
        (F.col("__first") - 1).alias("__o"), F.lit(True).alias("__seed"), F.col("__offset").alias("__add"))
    both = rows.withColumn("__add", F.lit(1).cast("long")).unionByName(seed_rows)
    counted = running(both, "__o", {name: ("sum", F.col("__add"))}, keys=[group], inclusive=True,
                      block_width=block_width)
    return counted.filter(~F.col("__seed")).drop("__o", "__seed", "__add")
