"""Criteria queries: an OR of AND-groups of simple column predicates.

Groups are plain lists of ``Column`` predicates. Empty groups are skipped; with no group
left there is no condition at all, so a select, count, update or delete applies to every
row. A null operand or an empty ``IN`` list is a mistake in the criteria and raises
``ValueError`` while the criteria are built, before any job runs.

All predicates are built-in comparisons, so Catalyst pushes them into the Parquet scan
(``PushedFilters``) and prunes the row groups they exclude.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_case(c) -> Column:
    """The column with letter case ignored by whichever predicate it is given to.

    Such a predicate is not pushed into the scan, which compares exact values.
    """
    return F.collate(_col(c), "UTF8_LCASE")


def _check(value, what: str):
    if value is None:
        raise ValueError(f"value for {what} cannot be null")
    return value


def is_null(c) -> Column:
    return _col(c).isNull()


def is_not_null(c) -> Column:
    return _col(c).isNotNull()


def eq(c, v) -> Column:
    return _col(c) == F.lit(_check(v, "="))


def ne(c, v) -> Column:
    return _col(c) != F.lit(_check(v, "<>"))


def gt(c, v) -> Column:
    return _col(c) > F.lit(_check(v, ">"))


def ge(c, v) -> Column:
    return _col(c) >= F.lit(_check(v, ">="))


def lt(c, v) -> Column:
    return _col(c) < F.lit(_check(v, "<"))


def le(c, v) -> Column:
    return _col(c) <= F.lit(_check(v, "<="))


def _values(values: Iterable, what: str) -> list:
    values = list(_check(values, what))
    if not values:
        raise ValueError(f"value list for {what} cannot be empty")
    for v in values:
        _check(v, what)
    return values


def in_list(c, values: Iterable) -> Column:
    return _col(c).isin(_values(values, "in"))


def not_in_list(c, values: Iterable) -> Column:
    return ~_col(c).isin(_values(values, "not in"))


def between(c, low, high) -> Column:
    return _col(c).between(_check(low, "between"), _check(high, "between"))


def not_between(c, low, high) -> Column:
    return ~_col(c).between(_check(low, "not between"), _check(high, "not between"))


def like(c, pattern: str, ignore_case: bool = False) -> Column:
    """SQL LIKE: ``%`` any run of characters, ``_`` one character.

    ``ignore_case`` does the same as :func:`any_case`, much faster on long texts.
    """
    return _col(c).ilike(_check(pattern, "like")) if ignore_case else _col(c).like(_check(pattern, "like"))


def not_like(c, pattern: str) -> Column:
    return ~_col(c).like(_check(pattern, "not like"))


def where(groups: Sequence[Sequence[Column]]) -> Column | None:
    """OR of the AND of each non-empty group; ``None`` when no group has a predicate."""
    conj = [reduce(lambda a, b: a & b, g) for g in groups if g]
    if not conj:
        return None
    return reduce(lambda a, b: a | b, conj)


def select_where(df: DataFrame, groups: Sequence[Sequence[Column]], distinct: bool = False,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Rows for which the criteria are true (null counts as false)."""
    cond = where(groups)
    out = df if cond is None else df.filter(cond)
    if columns:
        out = out.select(*columns)
    return out.distinct() if distinct else out


def count_where(df: DataFrame, groups: Sequence[Sequence[Column]]) -> DataFrame:
    """One row ``n``: the number of rows matching the criteria."""
    return select_where(df, groups).agg(F.count(F.lit(1)).alias("n"))


def ordered(df: DataFrame, *keys: tuple[str, bool]) -> DataFrame:
    """Sort by ``(column, descending)`` pairs, never by SQL text.

    Nulls come first in ascending order and last in descending order, as in MySQL.
    """
    return df.orderBy(*[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in keys])
