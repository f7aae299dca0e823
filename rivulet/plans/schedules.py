"""Jobs over the task-item tables ``schedules``, ``schedule_changes`` and ``accounts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import trim_columns
from rivulet.operators import changefeed, criteria as C, history, mutations, sorting
from rivulet.sources.tables import read_table

ITEM_COLUMNS = ["sid", "uid", "title", "completed"]


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "schedules")


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "schedule_changes")


def schedule_criteria_select(spark: SparkSession, folder: str) -> DataFrame:
    """(uid = 2 AND title LIKE 'check%') OR completed IS NULL."""
    groups = [[C.eq("uid", 2), C.like("title", "check%")], [C.is_null("completed")]]
    return C.select_where(_items(spark, folder), groups)


def criteria_null_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Owned items without a title."""
    return C.select_where(_items(spark, folder), [[C.is_not_null("uid"), C.is_null("title")]])


def criteria_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Items not completed whose title sorts at or after 'p'."""
    return C.select_where(_items(spark, folder), [[C.ne("completed", 1), C.ge("title", "p")]])


def criteria_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose state is 0 or 2 and whose owner is not 1, 2 or 3."""
    return C.select_where(_items(spark, folder), [[C.in_list("completed", [0, 2]), C.not_in_list("uid", [1, 2, 3])]])


def criteria_between(spark: SparkSession, folder: str) -> DataFrame:
    """Items with keys 1000..1999 whose owner is outside 1..10."""
    return C.select_where(_items(spark, folder), [[C.between("sid", 1000, 1999), C.not_between("uid", 1, 10)]])


def criteria_like(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose title contains 'pump' but not '(urgent)'."""
    return C.select_where(_items(spark, folder), [[C.like("title", "%pump%"), C.not_like("title", "%(urgent)%")]])


def lookup_schedules_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Items named by the change feed's keys, each once (a left-semi join on the key)."""
    keys = _changes(spark, folder).select("sid").filter(F.col("sid").isNotNull())
    return _items(spark, folder).join(keys, "sid", "left_semi")


def count_matching_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """The number of open items (completed = 0)."""
    return C.count_where(_items(spark, folder), [[C.eq("completed", 0)]])


def select_distinct_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (owner, state) pairs."""
    return C.select_where(_items(spark, folder), [], distinct=True, columns=["uid", "completed"])


def order_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Items by owner ascending (nulls first) then newest key, with 1-based positions."""
    numbered = sorting.number_in_order(_items(spark, folder), group="uid", within="sid", within_desc=True)
    return numbered.select(F.col("pos").cast("long").alias("pos"), *ITEM_COLUMNS)


def insert_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """The next table after inserting the feed's insert rows (missing keys numbered, conflicts rejected)."""
    rows = _changes(spark, folder).filter(F.col("op") == changefeed.INSERT)
    return mutations.insert_rows(_items(spark, folder), rows, key="sid").table


def insert_schedules_selective(spark: SparkSession, folder: str) -> DataFrame:
    """The next table after the feed's selective inserts (null fields take defaults)."""
    # No column defaults are known, so a null field stays null; the key is numbered.
    rows = _changes(spark, folder).filter(F.col("op") == changefeed.INSERT_SELECTIVE)
    return mutations.insert_rows(_items(spark, folder), rows, key="sid", defaults={}).table


def update_schedules_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The next table after full updates by key (latest change wins, nulls included)."""
    ch = mutations.updates_for(_changes(spark, folder), changefeed.UPDATE, "sid", ITEM_COLUMNS[1:])
    return mutations.update_by_key(_items(spark, folder), ch, key="sid").table


def update_schedules_by_key_selective(spark: SparkSession, folder: str) -> DataFrame:
    """The next table after selective updates by key (latest non-null value per column)."""
    ch = mutations.updates_for(_changes(spark, folder), changefeed.UPDATE_SELECTIVE, "sid", ITEM_COLUMNS[1:])
    return mutations.update_by_key(_items(spark, folder), ch, key="sid", selective=True).table


def update_schedules_where(spark: SparkSession, folder: str) -> DataFrame:
    """Where completed = 2: key and owner to themselves, title to null, completed to 0."""
    cond = C.where([[C.eq("completed", 2)]])
    values = {"sid": F.col("sid"), "uid": F.col("uid"), "title": F.lit(None), "completed": F.lit(0)}
    return mutations.update_where(_items(spark, folder), cond, values).table


def update_schedules_where_selective(spark: SparkSession, folder: str) -> DataFrame:
    """Where title LIKE 'pay %' and completed = 0: only completed is given, set to 1."""
    cond = C.where([[C.like("title", "pay %"), C.eq("completed", 0)]])
    values = {"sid": None, "uid": None, "title": None, "completed": 1}
    return mutations.update_where(_items(spark, folder), cond, values, selective=True).table


def delete_schedules_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The table without the items named by the feed's deletes."""
    keys = _changes(spark, folder).filter(F.col("op") == changefeed.DELETE)
    return mutations.delete_by_key(_items(spark, folder), keys, "sid").table


def delete_schedules_where(spark: SparkSession, folder: str) -> DataFrame:
    """The table without the done items (rows where the criteria are null stay)."""
    return mutations.delete_where(_items(spark, folder), C.where([[C.eq("completed", 1)]])).table


def apply_schedule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The next snapshot after replaying the whole change feed in seq order."""
    applied = changefeed.apply_changes(_items(spark, folder), _changes(spark, folder))
    return applied.snapshot


def schedule_snapshots_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Size, done items and rejects of the table after each UTC day of the change feed."""
    return changefeed.daily_report(_items(spark, folder), _changes(spark, folder))


def trim_string_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Items with titles stripped of leading and trailing control characters and spaces."""
    return trim_columns(_items(spark, folder))


def orphan_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Items owned by a uid that names no account (a left-anti join on uid)."""
    accounts = read_table(spark, folder, "accounts").select("uid")
    return _items(spark, folder).filter(F.col("uid").isNotNull()).join(accounts, "uid", "left_anti").select(*ITEM_COLUMNS)


def schedule_completion_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: items owned and how many are done, open or in another state."""
    per_owner = (_items(spark, folder).filter(F.col("uid").isNotNull()).groupBy("uid")
                 .agg(F.count(F.lit(1)).alias("items"),
                      F.count(F.when(F.col("completed") == 1, 1)).alias("done"),
                      F.count(F.when(F.col("completed") == 0, 1)).alias("open")))
    accounts = read_table(spark, folder, "accounts").select("uid", "username")
    out = accounts.join(per_owner, "uid", "left").fillna(0, subset=["items", "done", "open"])
    return out.select("uid", "username", "items", "done", "open",
                      (F.col("items") - F.col("done") - F.col("open")).alias("other"))


def unbounded_keyed_join(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts joined with the items they own on uid: every matching pair once."""
    accounts = read_table(spark, folder, "accounts").select("uid", "username")
    items = _items(spark, folder).filter(F.col("uid").isNotNull())
    return accounts.join(items, "uid", "inner").select("uid", "username", "sid", "title", "completed")


def schedule_change_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Changes the feed rejects: unknown op, update or delete without a key, insert of a present key."""
    return changefeed.apply_changes(_items(spark, folder), _changes(spark, folder)).rejects


def schedule_change_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per op, how many rows the change feed changed (accepted inserts, updates and deletes of present rows)."""
    applied = changefeed.apply_changes(_items(spark, folder), _changes(spark, folder))
    return changefeed.affected_per_op(applied.events)


def schedule_changes_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Per task item named by the change feed: changes of each op (exact names) and the last change time."""
    ch = _changes(spark, folder).filter(F.col("sid").isNotNull())
    return ch.groupBy("sid").agg(
        F.count(F.when(F.col("op").isin(changefeed.INSERT, changefeed.INSERT_SELECTIVE), 1)).alias("inserts"),
        F.count(F.when(F.col("op").isin(changefeed.UPDATE, changefeed.UPDATE_SELECTIVE), 1)).alias("updates"),
        F.count(F.when(F.col("op") == changefeed.DELETE, 1)).alias("deletes"),
        F.count(F.when(~F.col("op").isin(*changefeed.OPS) | F.col("op").isNull(), 1)).alias("unknown"),
        F.max("changed_at").alias("last_changed"))


def schedule_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every task item through the change feed, and the time span in which it held."""
    return history.extend_history(history.first_versions(_items(spark, folder)), _changes(spark, folder))


def criteria_ignoring_case(spark: SparkSession, folder: str) -> DataFrame:
    """Items that mention a pump in any letter case."""
    return C.select_where(_items(spark, folder), [[C.like("title", "%pump%", ignore_case=True)]])


def net_schedule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed boiled down to at most one change per task item."""
    items = _items(spark, folder)
    return changefeed.net_changes(items, changefeed.apply_changes(items, _changes(spark, folder)).snapshot)


def task_open_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of time in which a task item stood open, and how it ended."""
    return history.open_spells(_items(spark, folder), _changes(spark, folder))
