"""Apply a change feed of inserts, updates and deletes to a keyed table.

The feed is replayed in ``seq`` order without a per-row loop. For every key, what a change
sees (is the row there, what are its values) is a prefix over that key's earlier changes:

* presence before a change is the kind of the latest earlier insert-or-delete of the
  key (an insert leaves the row present, accepted or not; a delete leaves it absent), or
  the key's presence in the starting table when there is none;
* an insert is accepted exactly when the row is absent before it;
* a column's final value is the one written by the latest writer: an accepted insert, a
  full update, or a selective update that gives the column a value;
* a null key on insert takes ``hi + 1`` where ``hi`` is the greatest key seen so far. With
  ``c`` the number of numbered inserts so far and ``v`` the explicit insert keys,
  ``hi = c + max(base, max(v_j - c_j))`` over earlier explicit inserts ``j``, so two global
  running aggregates give every number (:func:`number_inserts` takes both in one pass).

The prefixes per key go through :func:`rivulet.operators.scan.running` (blocks of ``seq``), and the
final values through ``groupBy(key)`` with ``max(struct(seq, value))``, so a key changed a
million times is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import day_of
from rivulet.operators.scan import block_of, choose_block_width, running

INSERT, INSERT_SELECTIVE, UPDATE, UPDATE_SELECTIVE, DELETE = (
    "insert", "insert_selective", "update", "update_selective", "delete")
OPS = (INSERT, INSERT_SELECTIVE, UPDATE, UPDATE_SELECTIVE, DELETE)


class Applied(NamedTuple):
    snapshot: DataFrame      # the next table
    rejects: DataFrame       # seq, reason and the change
    events: DataFrame        # every valid change with its key, present_before and accepted flags
    high_key: DataFrame      # one row ``hi``: the greatest key seen, for numbering later inserts


class Replayed(NamedTuple):
    events: DataFrame        # valid changes, as above
    malformed: DataFrame     # changes with an unknown op or without a key they need
    inserts: DataFrame       # valid inserts as numbered by ``number_inserts``


def _reason(key: str) -> Column:
    op = F.col("op")
    return (F.when(op.isNull() | ~op.isin(*OPS), F.lit("unknown op"))
            .when(op.isin(UPDATE, UPDATE_SELECTIVE, DELETE) & F.col(key).isNull(), F.lit("missing key")))


def number_inserts(inserts: DataFrame, key: str, seq: str, base: Column, block_width: int, block_origin: int = 0) -> DataFrame:
    """Give every insert a key: its own, or the next number after the greatest key so far.

    ``base`` is the greatest key of the starting table (or a carried high-water mark). Adds
    ``auto_key`` and ``__c``, the numbered inserts up to the row. Every block of ``seq``
    counts on its own and then takes over the totals of the blocks before it.
    """
    in_block = Window.partitionBy("__block").orderBy(seq)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    local = (inserts.withColumns({"__block": block_of(seq, block_width, block_origin), "auto_key": F.col(key).isNull()})
             .withColumn("__n", F.count(F.when(F.col("auto_key"), 1)).over(upto))
             .withColumn("__lead", F.col(key) - F.col("__n"))
             .withColumn("__most", F.max("__lead").over(before)))
    # One row per block from here on.
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carry = (local.groupBy("__block").agg(F.max("__n").alias("__n"), F.max("__lead").alias("__lead"))
             .withColumn("__sum", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
             .select("__block", "__sum", F.max(F.col("__lead") - F.col("__sum")).over(earlier).alias("__top")))
    number = F.col("__c") + F.greatest(base, "__top", F.col("__most") - F.col("__sum"))
    return (local.join(carry, "__block").withColumn("__c", F.col("__sum") + F.col("__n"))
            .withColumn(key, F.coalesce(F.col(key), number)).drop("__block", "__n", "__lead", "__most", "__sum", "__top"))


def replay(table: DataFrame, changes: DataFrame, key: str, seq: str, columns: Sequence[str], base: Column,
           block_width: int | None = None, beside: Sequence[str] = (), starting: Sequence[str] = ()) -> Replayed:
    """Find what every change of the feed meets: its key, and whether that key is present.

    ``beside`` names further columns of ``changes`` to carry along, ``starting`` columns of
    ``table`` whose first value comes with each change as ``start_<column>``.
    """
    feed = changes.select(seq, "op", key, *columns, *beside).withColumn("reason", _reason(key))
    valid = feed.filter(F.col("reason").isNull()).drop("reason")
    is_insert = F.col("op").isin(INSERT, INSERT_SELECTIVE)
    width, origin = (block_width, 0) if block_width else choose_block_width(changes, seq)
    inserts = number_inserts(valid.filter(is_insert), key, seq, base, width, origin)
    events = inserts.drop("__c").unionByName(valid.filter(~is_insert).withColumn("auto_key", F.lit(False)))

    start = table.select(key, F.lit(True).alias("__initial"), *[F.col(c).alias(f"start_{c}") for c in starting])
    scanned = running(events.join(start, key, "left"), seq,
                      {"__last": ("last", is_insert, F.when(F.col("op").isin(INSERT, INSERT_SELECTIVE, DELETE), F.col(seq)))},
                      keys=[key], inclusive=False, block_width=block_width, bounds_from=changes.select(seq))
    present = F.when(F.col("__last_at").isNotNull(), F.col("__last")).otherwise(F.col("__initial").isNotNull())
    events = (scanned.withColumn("present_before", present).drop("__last", "__last_at", "__initial")
              .withColumn("accepted", is_insert != F.col("present_before")))
    return Replayed(events, feed.filter(F.col("reason").isNotNull()), inserts)


def named_keys(changes: DataFrame, base: Column, key: str = "sid", seq: str = "seq") -> DataFrame:
    """The keys that the valid changes of a feed name or are numbered with, from ``base`` on."""
    valid = changes.select(seq, "op", key).filter(_reason(key).isNull())
    is_insert = F.col("op").isin(INSERT, INSERT_SELECTIVE)
    inserts = number_inserts(valid.filter(is_insert), key, seq, base, *choose_block_width(changes, seq))
    return inserts.select(key).union(valid.filter(~is_insert).select(key))


def _greatest_key(table: DataFrame, key: str) -> Column:
    return table.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).scalar()


def apply_changes(table: DataFrame, changes: DataFrame, key: str = "sid", seq: str = "seq",
                  columns: Sequence[str] = ("uid", "title", "completed"), base_key: Column | None = None,
                  block_width: int | None = None) -> Applied:
    """Replay ``changes`` on ``table`` and return the next snapshot, rejects and events.

    ``changes`` has ``seq, op, <key>, <columns...>``. Ops are compared exactly; unknown
    ops and updates or deletes without a key are rejects, as are inserts of a key that is
    present at that point. Updates and deletes of absent keys change nothing.
    """
    columns = list(columns)
    base = _greatest_key(table, key) if base_key is None else base_key
    events, malformed, inserts = replay(table, changes, key, seq, columns, base, block_width)
    hi = inserts.agg(F.max("__c").alias("c"), F.max(F.when(~F.col("auto_key"), F.col(key) - F.col("__c"))).alias("m"))
    high_key = hi.select((F.coalesce(F.col("c"), F.lit(0)) + F.greatest(base, "m")).alias("hi"))

    is_insert = F.col("op").isin(INSERT, INSERT_SELECTIVE)
    taken = events.filter(is_insert & ~F.col("accepted")).withColumn("reason", F.lit("key exists"))
    rejects = malformed.select(seq, "reason", "op", key, *columns).unionByName(taken.select(seq, "reason", "op", key, *columns))

    writes_all = (is_insert & F.col("accepted")) | (F.col("op") == UPDATE)
    is_presence = is_insert | (F.col("op") == DELETE)
    aggs = [F.max(F.when(is_presence, F.struct(F.col(seq), (F.col("op") != DELETE).alias("p")))).alias("__presence")]
    for c in columns:
        writes = writes_all | ((F.col("op") == UPDATE_SELECTIVE) & F.col(c).isNotNull())
        aggs.append(F.max(F.when(writes, F.struct(F.col(seq), F.col(c).alias("v")))).alias(f"__w_{c}"))
    final = events.groupBy(key).agg(*aggs)
    merged = table.withColumn("__was", F.lit(True)).join(final, key, "full_outer")
    present = F.when(F.col("__presence").isNotNull(), F.col("__presence.p")).otherwise(F.coalesce(F.col("__was"), F.lit(False)))
    snapshot = merged.filter(present).select(
        key, *[F.when(F.col(f"__w_{c}").isNotNull(), F.col(f"__w_{c}.v")).otherwise(F.col(c)).alias(c) for c in columns])
    return Applied(snapshot, rejects, events, high_key)


def affected_per_op(events: DataFrame) -> DataFrame:
    """How many rows each op changed: accepted inserts, updates and deletes of present rows."""
    return events.groupBy("op").agg(F.count(F.when(F.col("accepted"), 1)).alias("affected"))


def daily_report(table: DataFrame, changes: DataFrame, time_col: str = "changed_at", key: str = "sid",
                 seq: str = "seq", done_col: str = "completed", block_width: int | None = None) -> DataFrame:
    """Size and completion of the table after each UTC day of changes, in one pass.

    Every change moves the row count by (present after - present before) and the count of
    done rows by ([present and done] after - [present and done] before). The value of the
    done column before and after a change is the latest earlier writer's, again a keyed
    running aggregate; per-day sums of the moves then accumulate over the (few) days.
    """
    dated = changes.withColumn("day", day_of(time_col))
    events, malformed, _ = replay(table, dated, key, seq, [done_col], _greatest_key(table, key), block_width,
                                  beside=["day"], starting=[done_col])
    ops = F.col("op")
    is_insert = ops.isin(INSERT, INSERT_SELECTIVE)
    writes = ((is_insert & F.col("accepted")) | (ops == UPDATE)
              | ((ops == UPDATE_SELECTIVE) & F.col(done_col).isNotNull()))
    scanned = running(events, seq, {"__lw": ("last", F.col(done_col), F.when(writes, F.col(seq)))},
                      keys=[key], inclusive=False, block_width=block_width, bounds_from=changes.select(seq))
    before_val = F.when(F.col("__lw_at").isNotNull(), F.col("__lw")).otherwise(F.col(f"start_{done_col}"))
    after_val = F.when(writes, F.col(done_col)).otherwise(before_val)
    present_after = F.when(is_insert, F.lit(True)).when(ops == DELETE, F.lit(False)).otherwise(F.col("present_before"))
    done_before = F.col("present_before") & F.coalesce(before_val == 1, F.lit(False))
    done_after = present_after & F.coalesce(after_val == 1, F.lit(False))
    moves = scanned.select(
        "day",
        (present_after.cast("int") - F.col("present_before").cast("int")).alias("items"),
        (done_after.cast("int") - done_before.cast("int")).alias("done"),
        (is_insert & ~F.col("accepted")).cast("int").alias("rejected"))
    unread = malformed.select("day", F.lit(0).alias("items"), F.lit(0).alias("done"), F.lit(1).alias("rejected"))
    per_day = moves.unionByName(unread).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("items", "done", "rejected")])
    start = table.agg(F.struct(F.count(F.lit(1)).alias("items"), F.count(F.when(F.col(done_col) == 1, 1)).alias("done"))).scalar()
    # One row per calendar day with changes: a small table, so one ordered window is fine.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", *[(F.sum(c).over(upto) + start[c]).alias(c) for c in ("items", "done")], "rejected")


def net_changes(before: DataFrame, after: DataFrame, key: str = "sid", columns: Sequence[str] = ("uid", "title", "completed")) -> DataFrame:
    """The fewest changes that turn one state of a table into another: ``key, op`` and the new values.

    One row per key that differs, in any order: an insert, an update or a delete (all values
    null). Null equals null; letter case and white space count.
    """
    old, new = (table.select(key, F.struct(*columns).alias(name)) for table, name in ((before, "old"), (after, "new")))
    op = F.when(F.col("old").isNull(), F.lit(INSERT)).when(F.col("new").isNull(), F.lit(DELETE)).otherwise(F.lit(UPDATE))
    return old.join(new, key, "full").filter(~F.col("old").eqNullSafe(F.col("new"))).select(key, op.alias("op"), "new.*")
