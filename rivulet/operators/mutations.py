"""Bulk changes to a keyed table: each call takes a snapshot and returns the next one.

A change never rewrites its input in place: callers write the returned snapshot to a new
path (:func:`rivulet.sinks.tables.write_snapshot`). Several changes to one key apply in
``seq`` order, computed with ``groupBy`` + ``max(struct(seq, ...))`` so that Spark
aggregates partially before the shuffle and a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import running


class Change(NamedTuple):
    """The next snapshot and a lazy DataFrame of what the change did."""
    table: DataFrame
    report: DataFrame


def _value_columns(table: DataFrame, key: str) -> list[str]:
    return [c for c in table.columns if c != key]


def insert_rows(table: DataFrame, rows: DataFrame, key: str, seq: str = "seq",
                defaults: Mapping[str, Column] | None = None, block_width: int | None = None) -> Change:
    """Insert ``rows`` (in ``seq`` order) into ``table``.

    A null key is numbered after the table's greatest key, counting up in ``seq`` order
    over the rows with a null key. ``defaults`` (column -> value) fill null fields, as a
    selective insert leaves them to column defaults. A key already in the table, or given
    by an earlier new row, makes the row a reject. Returns the next table and the rejects
    (``seq``, ``reason`` and the row).
    """
    cols = _value_columns(table, key)
    base = table.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).scalar()
    new = rows.select(seq, key, *cols)
    if defaults:
        new = new.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})
    numbered = running(new, seq, {"__k": ("sum", F.when(F.col(key).isNull(), F.lit(1)).otherwise(F.lit(0)))},
                       inclusive=True, block_width=block_width)
    numbered = numbered.withColumn(key, F.coalesce(F.col(key), base + F.col("__k"))).drop("__k")
    first = numbered.groupBy(key).agg(F.min(seq).alias("__first"))
    tagged = (numbered.join(first, key, "left")
              .join(table.select(key).withColumn("__exists", F.lit(True)), key, "left"))
    reason = (F.when(F.col("__exists"), F.lit("key exists"))
              .when(F.col(seq) != F.col("__first"), F.lit("key given by an earlier row")))
    tagged = tagged.withColumn("reason", reason)
    accepted = tagged.filter(F.col("reason").isNull()).select(key, *cols)
    rejects = tagged.filter(F.col("reason").isNotNull()).select(seq, "reason", key, *cols)
    return Change(table.select(key, *cols).unionByName(accepted), rejects)


def update_by_key(table: DataFrame, changes: DataFrame, key: str, seq: str = "seq",
                  selective: bool = False) -> Change:
    """Overwrite non-key columns by key from ``changes``; the latest change per key wins.

    A full update sets every column, nulls included. A selective update sets, per column,
    the latest non-null value given; a null can never be set. Unknown keys change nothing.
    Returns the next table and one row ``affected``: the number of table rows changed.
    """
    cols = _value_columns(table, key)
    ch = changes.filter(F.col(key).isNotNull())
    if selective:
        aggs = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(seq), F.col(c).alias("v")))).alias(f"__n_{c}")
                for c in cols]
    else:
        aggs = [F.max(F.struct(F.col(seq), *[F.col(c) for c in cols])).alias("__latest")]
    latest = ch.groupBy(key).agg(*aggs).withColumn("__hit", F.lit(True))
    joined = table.join(latest, key, "left")
    if selective:
        new = {c: F.when(F.col(f"__n_{c}").isNotNull(), F.col(f"__n_{c}.v")).otherwise(F.col(c)) for c in cols}
    else:
        new = {c: F.when(F.col("__hit"), F.col(f"__latest.{c}")).otherwise(F.col(c)) for c in cols}
    out = joined.withColumns(new)
    report = out.agg(F.count(F.when(F.col("__hit"), 1)).alias("affected"))
    return Change(out.select(key, *cols), report)


def update_where(table: DataFrame, condition: Column | None, values: Mapping[str, Column | object],
                 selective: bool = False) -> Change:
    """Set columns on the rows where ``condition`` is true, all from the old row at once.

    ``values`` maps a column to a Column or a literal; the key may be set too. A selective
    update only sets the columns whose value is not null (literal ``None`` is skipped); with
    none left it changes nothing. Rows where the condition is false or null stay.
    ``condition=None`` means no criteria: every row matches.
    """
    vals = {c: (v if isinstance(v, Column) else F.lit(v)) for c, v in values.items()
            if not (selective and v is None)}
    hit = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    if not vals:
        out = table
        report_hit = F.lit(False)
    else:
        out = table.select(*[(F.when(hit, vals[c].cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                               if c in vals else F.col(c)) for c in table.columns])
        report_hit = hit
    report = table.agg(F.count(F.when(report_hit, 1)).alias("affected"))
    return Change(out, report)


def delete_by_key(table: DataFrame, keys: DataFrame, key: str) -> Change:
    """Remove the rows whose key appears in ``keys`` (nulls and repeats ignored)."""
    k = keys.select(key).filter(F.col(key).isNotNull())
    remaining = table.join(k, key, "left_anti")
    deleted = table.join(k, key, "left_semi")
    return Change(remaining, deleted)


def delete_where(table: DataFrame, condition: Column | None) -> Change:
    """Remove the rows where ``condition`` is true; null keeps the row.

    ``condition=None`` means no criteria, which deletes every row.
    """
    if condition is None:
        return Change(table.limit(0), table)
    hit = F.coalesce(condition, F.lit(False))
    return Change(table.filter(~hit), table.filter(hit))


def affected_count(change: Change) -> DataFrame:
    """Number of rows a change touched, as one row ``n``."""
    rep = change.report
    if "affected" in rep.columns:
        return rep.select(F.col("affected").alias("n"))
    return rep.agg(F.count(F.lit(1)).alias("n"))


def updates_for(changes: DataFrame, op: str, key: str, columns: Sequence[str], seq: str = "seq") -> DataFrame:
    """The rows of a change feed whose ``op`` is exactly ``op``, with a non-null key."""
    return changes.filter((F.col("op") == op) & F.col(key).isNotNull()).select(seq, key, *columns)
