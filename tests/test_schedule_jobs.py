"""Task-item jobs equal their reference SQL; criteria reject null operands and empty lists."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators import criteria as C, mutations
from rivulet.plans import schedules, schedules_sql
from tests.conftest import assert_same_rows, duck

JOBS = [
    "schedule_criteria_select", "criteria_null_checks", "criteria_compare", "criteria_in_list", "criteria_between",
    "criteria_like", "lookup_schedules_by_key", "count_matching_schedules", "select_distinct_schedules",
    "order_schedules", "insert_schedules", "insert_schedules_selective", "update_schedules_by_key",
    "update_schedules_by_key_selective", "update_schedules_where", "update_schedules_where_selective",
    "delete_schedules_by_key", "delete_schedules_where", "trim_string_columns", "orphan_schedules",
    "schedule_completion_by_user", "unbounded_keyed_join", "schedule_changes_per_item",
    "criteria_ignoring_case",
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_root, folder_name, job):
    folder = f"{data_root}/{folder_name}"
    got = getattr(schedules, job)(spark, folder)
    expected = duck(folder, getattr(schedules_sql, job.upper() + "_SQL"))
    assert_same_rows(got, expected, got.columns)


@pytest.fixture()
def items(spark):
    return spark.createDataFrame([(1, 1, "read", 0), (2, 1, "run", 1), (3, 2, None, None)],
                                 "sid long, uid long, title string, completed int")


def _sids(df):
    return sorted(r.sid for r in df.collect())


def test_criteria_cases(items):
    assert _sids(C.select_where(items, [[C.ne("completed", 1)]])) == [1]
    groups = [[C.eq("uid", 1), C.like("title", "ru%")], [C.is_null("completed")]]
    assert _sids(C.select_where(items, groups)) == [2, 3]
    assert _sids(C.select_where(items, [])) == [1, 2, 3]
    assert _sids(C.select_where(items, [[], []])) == [1, 2, 3]
    with pytest.raises(ValueError):
        C.eq("uid", None)
    with pytest.raises(ValueError):
        C.in_list("uid", [])
    with pytest.raises(ValueError):
        C.in_list("uid", [1, None])


def test_criteria_can_ignore_letter_case(spark):
    df = spark.createDataFrame([(1, "Milk"), (2, "MILK"), (3, "silk"), (4, None)], "sid long, title string")
    title = C.any_case("title")
    assert _sids(C.select_where(df, [[C.eq(title, "milk")]])) == [1, 2]
    assert _sids(C.select_where(df, [[C.ne(title, "milk")]])) == [3]
    assert _sids(C.select_where(df, [[C.in_list(title, ["mIlK", "x"])]])) == [1, 2]
    assert _sids(C.select_where(df, [[C.like(title, "m%K")]])) == [1, 2]
    assert _sids(C.select_where(df, [[C.between(title, "MA", "mz")]])) == [1, 2]
    assert _sids(C.select_where(df, [[C.eq("title", "milk")]])) == []


def test_update_and_delete_cases(spark, items):
    ch = spark.createDataFrame([(0, 1, None, "x", None)], "seq long, sid long, uid long, title string, completed int")
    full = {r.sid: tuple(r) for r in mutations.update_by_key(items, ch, "sid").table.collect()}
    assert full[1] == (1, None, "x", None)
    sel = {r.sid: tuple(r) for r in mutations.update_by_key(items, ch, "sid", selective=True).table.collect()}
    assert sel[1] == (1, 1, "x", 0)
    kept = mutations.delete_where(items, C.eq("completed", 1))
    assert _sids(kept.table) == [1, 3] and _sids(kept.report) == [2]
    everything = mutations.delete_where(items, None)
    assert everything.table.count() == 0
    none_given = mutations.update_where(items, C.eq("uid", 1), {"title": None}, selective=True)
    assert none_given.report.first().affected == 0 and sorted(map(tuple, none_given.table.collect())) == sorted(map(tuple, items.collect()))
