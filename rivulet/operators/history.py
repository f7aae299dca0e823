"""Version history of a keyed table: every state that a row has had, and when it held.

A change begins a version if it inserts a row or alters one of its columns, and ends the
version before it; a delete only ends one. What a change alters follows from the values that
the latest earlier writers of each column left, which :func:`rivulet.operators.scan.running`
carries forward per key, in blocks. So a key with very many changes is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.changefeed import DELETE, INSERT, INSERT_SELECTIVE, UPDATE, UPDATE_SELECTIVE, replay
from rivulet.operators.scan import running

COLUMNS = ("uid", "title", "completed")


def first_versions(table: DataFrame, key: str = "sid", columns: Sequence[str] = COLUMNS) -> DataFrame:
    """The history of a table before any change: version 1 of each row, valid since ever."""
    nothing = F.lit(None).cast("timestamp")
    return table.select(key, F.lit(1).cast("long").alias("version"), *columns, nothing.alias("valid_from"), nothing.alias("valid_to"))


def current_rows(history: DataFrame, key: str = "sid", columns: Sequence[str] = COLUMNS) -> DataFrame:
    """The table as it stands at the end of ``history``."""
    return history.filter(F.col("valid_to").isNull()).select(key, *columns)


def greatest_key(history: DataFrame, key: str = "sid") -> int:
    """The greatest key the table has ever held, 0 if it never held a row."""
    return history.agg(F.max(key)).first()[0] or 0


def _turns(current: DataFrame, changes: DataFrame, base: Column, key: str, seq: str, columns: Sequence[str], time: str) -> DataFrame:
    """The changes that begin or end a version, with the values they leave: ``begins`` is false for deletes."""
    events = replay(current, changes, key, seq, columns, base, beside=[time], starting=columns).events
    op, inserts = F.col("op"), F.col("op").isin(INSERT, INSERT_SELECTIVE) & F.col("accepted")
    writes = {c: inserts | (op == UPDATE) | ((op == UPDATE_SELECTIVE) & F.col(c).isNotNull()) for c in columns}
    carried = running(events, seq, {f"was_{c}": ("last", F.col(c), F.when(writes[c], F.col(seq))) for c in columns},
                      keys=[key], inclusive=False, bounds_from=changes.select(seq))
    before = {c: F.when(F.col(f"was_{c}_at").isNotNull(), F.col(f"was_{c}")).otherwise(F.col(f"start_{c}")) for c in columns}
    altered = F.lit(False)
    for c in columns:
        altered |= writes[c] & ~F.col(c).eqNullSafe(before[c])
    begins = inserts | (op.isin(UPDATE, UPDATE_SELECTIVE) & F.col("present_before") & altered)
    return (carried.withColumn("begins", begins).filter(F.col("begins") | ((op == DELETE) & F.col("present_before")))
            .select(key, seq, time, "begins", *[F.when(writes[c], F.col(c)).otherwise(before[c]).alias(c) for c in columns]))


def extend_history(history: DataFrame, changes: DataFrame, base_key: int | None = None, key: str = "sid", seq: str = "seq",
                   columns: Sequence[str] = COLUMNS, time: str = "changed_at") -> DataFrame:
    """``history`` after ``changes``: ``key, version, columns, valid_from, valid_to``.

    Changes follow the rules of :func:`rivulet.operators.changefeed.apply_changes`; rejected
    ones and those that alter nothing leave no trace. Versions count on from 1 for each key, also
    after a delete. ``base_key`` is the greatest key the table has ever held, by default that
    of ``history``; give it if ``history`` is only a part of the whole. Taking in a feed batch
    by batch gives the same rows as taking it in at once.
    """
    base = F.lit(greatest_key(history, key) if base_key is None else base_key)
    turns = _turns(current_rows(history, key, columns), changes, base, key, seq, columns, time).checkpoint()

    counted = running(turns, seq, {"begun": ("sum", F.col("begins").cast("long"))}, keys=[key])
    backward = running(counted.withColumn("back", -F.col(seq)), "back", {"ended": ("last", F.col(time), F.col("back"))}, keys=[key], inclusive=False)
    known = history.groupBy(key).agg(F.max("version").alias("known"))
    new = (backward.filter("begins").join(known, key, "left")
           .select(key, (F.coalesce("known", F.lit(0)) + F.col("begun")).alias("version"), *columns, F.col(time).alias("valid_from"), F.col("ended").alias("valid_to")))

    closing = turns.groupBy(key).agg(F.min_by(time, seq).alias("closed"))
    old = history.join(closing, key, "left").select(key, "version", *columns, "valid_from", F.coalesce("valid_to", "closed").alias("valid_to"))
    return old.unionByName(new)


def open_spells(table: DataFrame, changes: DataFrame, key: str = "sid", seq: str = "seq", columns: Sequence[str] = COLUMNS,
                state: str = "completed", owner: str = "uid", time: str = "changed_at") -> DataFrame:
    """Every stretch of time in which a row of ``table`` stood open (``state`` 0) while ``changes`` came in.

    ``key, spell`` (from 1 per key), ``owner`` at its end, ``opened_at`` (null if open from the
    start), ``closed_at`` (null while open), ``outcome`` and ``seconds``. Changes of other columns
    do not interrupt a spell; a delete ends it, also if the key is inserted again at once.
    """
    turns = _turns(table, changes, F.lit(greatest_key(table, key)), key, seq, columns, time).select(key, seq, time, "begins", owner, state)
    before_all = changes.agg(F.coalesce(F.min(seq), F.lit(0)) - 1).scalar()
    start = table.select(key, before_all.alias(seq), F.lit(None).cast("timestamp").alias(time), F.lit(True).alias("begins"), owner, state)
    events = start.unionByName(turns).withColumn("open", F.col("begins") & F.coalesce(F.col(state) == 0, F.lit(False))).checkpoint()

    seen = running(events, seq, {"was_open": ("last", F.col("open"), F.col(seq))}, keys=[key], inclusive=False, bounds_from=changes.select(seq))
    was_open = F.coalesce("was_open", F.lit(False))
    within = seen.withColumns({"opens": F.col("open") & ~was_open, "closes": ~F.col("open") & was_open}).filter("open or closes")
    numbered = running(within, seq, {"spell": ("sum", F.col("opens").cast("long"))}, keys=[key], bounds_from=changes.select(seq))
    outcome = F.when(~F.col("begins"), "deleted").when(F.col(state) == 1, "done").otherwise("other")
    spells = numbered.groupBy(key, "spell").agg(
        F.max_by(owner, F.when(F.col("open"), F.col(seq))).alias(owner), F.min_by(time, seq).alias("opened_at"),
        F.max(F.when(F.col("closes"), F.col(time))).alias("closed_at"), F.max(F.when(F.col("closes"), outcome)).alias("outcome"))
    return spells.withColumn("seconds", (F.unix_micros("closed_at") - F.unix_micros("opened_at")) / 1_000_000)
