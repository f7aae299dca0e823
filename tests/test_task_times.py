"""Net changes and open times of task items, against their definitions on single rows."""

import pytest

from rivulet.operators import changefeed
from rivulet.plans import schedules
from rivulet.sources.tables import TABLE_SCHEMAS, read_table

ITEM = ("sid", "uid", "title", "completed")


def rows(df, *columns):
    return sorted(str(tuple(r)) for r in df.select(*columns).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_net_changes_lead_to_the_same_table(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    items, changes = read_table(spark, folder, "schedules"), read_table(spark, folder, "schedule_changes")
    before = {r["sid"]: tuple(r) for r in items.select(*ITEM).collect()}
    after = {r["sid"]: tuple(r) for r in changefeed.apply_changes(items, changes).snapshot.select(*ITEM).collect()}
    net = schedules.net_schedule_changes(spark, folder).checkpoint()
    expected = {k: ("delete", None, None, None) for k in before.keys() - after.keys()}
    expected |= {k: ("update" if k in before else "insert", *v[1:]) for k, v in after.items() if before.get(k) != v}
    assert {r["sid"]: (r["op"], r["uid"], r["title"], r["completed"]) for r in net.collect()} == expected
    assert net.count() == len(expected)

    feed = net.selectExpr("hash(sid) + 5000000000 * (sid % 7) as seq", "*", "timestamp'2026-05-01' as changed_at")  # in any order
    applied = changefeed.apply_changes(items, feed)
    assert applied.rejects.isEmpty()
    assert {r["sid"]: tuple(r) for r in applied.snapshot.select(*ITEM).collect()} == after


def replayed_spells(items, changes):
    """Spells by applying one change after the other."""
    now = {r["sid"]: [r["uid"], r["title"], r["completed"]] for r in items}
    spells, top = {}, max(now, default=0)

    def follow(sid, time, gone=False):
        past = spells.setdefault(sid, [])
        is_open = not gone and now[sid][2] == 0
        running = past and past[-1][3] is None
        if is_open and running:
            past[-1][0] = now[sid][0]
        elif is_open:
            past.append([now[sid][0], time, None, None])
        elif running:
            past[-1][2:] = time, "deleted" if gone else "done" if now[sid][2] == 1 else "other"

    for sid in now:
        follow(sid, None)
    for c in sorted(changes, key=lambda c: c["seq"]):
        op, sid, given = c["op"], c["sid"], [c["uid"], c["title"], c["completed"]]
        if op in ("insert", "insert_selective") and (sid is None or sid not in now):
            sid = top + 1 if sid is None else sid
            top, now[sid] = max(top, sid), given
            follow(sid, c["changed_at"])
        elif op == "delete" and sid in now:
            follow(sid, c["changed_at"], gone=True)
            del now[sid]
        elif op in ("update", "update_selective") and sid in now:
            now[sid] = [old if op == "update_selective" and new is None else new for old, new in zip(now[sid], given)]
            follow(sid, c["changed_at"])
    return sorted(str((sid, i + 1, *spell)) for sid, past in spells.items() for i, spell in enumerate(past))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_times_equal_a_replay(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    items, changes = read_table(spark, folder, "schedules"), read_table(spark, folder, "schedule_changes")
    found = schedules.task_open_times(spark, folder).checkpoint()
    assert rows(found, "sid", "spell", "uid", "opened_at", "closed_at", "outcome") == replayed_spells(items.collect(), changes.collect())
    snapshot = changefeed.apply_changes(items, changes).snapshot
    assert rows(found.filter("closed_at is null"), "sid") == rows(snapshot.filter("completed = 0"), "sid")


def test_a_delete_parts_two_spells_of_the_same_instant(spark):
    from rivulet.operators.history import open_spells

    items = spark.createDataFrame([(1, 7, "a", 0), (2, 7, "b", 1)], TABLE_SCHEMAS["schedules"])
    at = "timestamp'2026-03-01 00:00:00.5'"
    changes = spark.sql(f"""select * from values (1L, 'update', 1L, 8L, 'new', 0, {at}), (2L, 'delete', 1L, null, null, null, {at}),
        (3L, 'insert', 1L, 9L, 'again', 0, {at}), (4L, 'update', 1L, 9L, 'again', 2, {at} + interval 90 seconds) as t(seq, op, sid, uid, title, completed, changed_at)""")
    found = {r["spell"]: (r["sid"], r["uid"], r["outcome"], r["seconds"]) for r in open_spells(items, changes).collect()}
    assert found == {1: (1, 8, "deleted", None), 2: (1, 9, "other", 90.0)}
    assert open_spells(items, changes.limit(0)).count() == 1
