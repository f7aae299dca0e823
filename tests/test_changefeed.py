"""The change feed, replayed by Spark, equals a one-change-at-a-time replay in Python."""

import datetime as dt

import pandas as pd
import pytest

from rivulet.operators import changefeed
from rivulet.sources.tables import read_table

OPS = {"insert", "insert_selective", "update", "update_selective", "delete"}


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def replay(items: pd.DataFrame, changes: pd.DataFrame):
    """Apply changes one by one; return the final table and per-day (items, done, rejected)."""
    table = {int(r.sid): (_none(r.uid), _none(r.title), _none(r.completed)) for r in items.itertuples()}
    hi = max(table) if table else 0
    days = {}
    for r in changes.sort_values("seq").itertuples():
        day = pd.Timestamp(r.changed_at).tz_convert("UTC").date() if pd.Timestamp(r.changed_at).tzinfo else pd.Timestamp(r.changed_at).date()
        rejected = days.get(day, (0, 0, 0))[2]
        op, sid = _none(r.op), _none(r.sid)
        vals = (_none(r.uid), _none(r.title), _none(r.completed))
        if op not in OPS or (op in ("update", "update_selective", "delete") and sid is None):
            rejected += 1
        elif op.startswith("insert"):
            if sid is None:
                hi += 1
                sid = hi
            sid = int(sid)
            hi = max(hi, sid)
            if sid in table:
                rejected += 1
            else:
                table[sid] = vals
        elif op == "delete":
            table.pop(int(sid), None)
        elif int(sid) in table:
            old = table[int(sid)]
            table[int(sid)] = vals if op == "update" else tuple(o if v is None else v for o, v in zip(old, vals))
        done = sum(1 for v in table.values() if v[2] == 1)
        days[day] = (len(table), done, rejected)
    return table, days


def _check(spark, items_df, changes_df):
    applied = changefeed.apply_changes(items_df, changes_df, block_width=64)
    got = {r.sid: (r.uid, r.title, r.completed) for r in applied.snapshot.collect()}
    expected, days = replay(items_df.toPandas(), changes_df.toPandas())
    assert len(got) == len(expected)
    assert got == expected
    report = {r.day: (r.items, r.done, r.rejected) for r in changefeed.daily_report(items_df, changes_df, block_width=64).collect()}
    assert report == days


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_replay_on_tables(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    _check(spark, read_table(spark, folder, "schedules"), read_table(spark, folder, "schedule_changes"))


def test_matches_replay_on_edge_cases(spark):
    items = spark.createDataFrame([(1, 1, "a", 0), (5, 2, "b", 1)], "sid long, uid long, title string, completed int")
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    day2 = t + dt.timedelta(days=1)
    rows = [
        (1, "insert", None, 3, "new", 0, t),            # numbered 6
        (2, "insert", 100, 3, "far", 1, t),             # explicit high key
        (3, "insert_selective", None, None, None, None, t),  # numbered 101
        (4, "delete", 100, None, None, None, t),
        (5, "insert", 100, 4, "again", None, t),        # accepted: 100 was deleted
        (6, "insert", 5, 9, "dup", 1, t),               # rejected: 5 exists
        (7, "update_selective", 5, None, "B", None, day2),
        (8, "update", 1, None, None, None, day2),       # sets nulls
        (9, "UPDATE", 1, 1, "x", 1, day2),              # unknown op
        (10, None, 1, 1, "x", 1, day2),                 # null op
        (11, "delete", None, None, None, None, day2),   # missing key
        (12, "update", 77, 1, "ghost", 1, day2),        # absent key: no change
        (13, "insert", None, 1, "n", 1, day2),          # numbered 102
        (14, "delete", 5, None, None, None, day2),
        (15, "insert", 5, 1, "back", 1, day2),          # re-insert after delete
    ]
    changes = spark.createDataFrame(rows, "seq long, op string, sid long, uid long, title string, completed int, changed_at timestamp")
    _check(spark, items, changes)
