"""Row transforms: projections, filters, flat-maps, routing, keying and merging.

All of these are narrow (no shuffle) except :func:`key_by`, and all stay inside
whole-stage code generation: they are plain Column expressions, no Python per row.
They work the same on a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import code_points, space_tokens


def map_project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """One output row per input row: the given expressions (a map function)."""
    return df.select(*exprs)


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` is true (null counts as false)."""
    return df.filter(condition)


def rewrite_by_rules(df: DataFrame, column: str, rules: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Rewrite ``column`` with the value of the first rule whose condition holds.

    ``rules`` is an ordered list of ``(condition, new_value)``; rows matching no rule
    (or with a null condition) keep their value.
    """
    expr = None
    for cond, value in rules:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return df
    return df.withColumn(column, expr.otherwise(F.col(column)))


def shift_event_times(df: DataFrame, ts: str = "ts") -> DataFrame:
    """The disorder rule of the watermark demo: +7 when ts mod 10 is 6, +8 when it is 8.

    ``pmod`` is not used on purpose: Java's ``%`` keeps the dividend's sign, so a negative
    time never matches either rule, and ``%`` in Spark SQL behaves the same way.
    """
    t = F.col(ts)
    return rewrite_by_rules(df, ts, [((t % 10) == 6, t + 7), ((t % 10) == 8, t + 8)])


def flat_map(df: DataFrame, values: Column, keep: Sequence[str] = (), value_name: str = "value") -> DataFrame:
    """Zero or more rows per input row: one per element of the array ``values``.

    Adds ``pos`` (0-based emission order). A null or empty array emits nothing.
    """
    return df.select(*keep, F.posexplode(values).alias("pos", value_name)).withColumn("pos", F.col("pos").cast("int"))


def sensor_fields(id_col: str = "id", ts_col: str = "ts", vc_col: str = "vc") -> Column:
    """The flat-map of the sensor demo: sensor_1 gives its id, sensor_2 gives ts then vc."""
    i = F.col(id_col)
    return (F.when(i == "sensor_1", F.array(i))
            .when(i == "sensor_2", F.array(F.col(ts_col).cast("string"), F.col(vc_col).cast("string"))))


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str, name: str = "route") -> DataFrame:
    """Tag every row with exactly one output name: the first rule that holds, else ``default``.

    Rows whose conditions are null go to ``default``, so the routes always partition the
    input. :func:`split_routes` gives one DataFrame per route; a writer can instead use
    ``partitionBy(name)`` to deliver each route to its own directory in one pass.
    """
    expr = None
    for label, cond in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    tag = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.select(tag.alias(name), *df.columns)


def split_routes(routed: DataFrame, labels: Sequence[str], name: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route label of a routed DataFrame (each a filter, no shuffle)."""
    return {label: routed.filter(F.col(name) == label).drop(name) for label in labels}


def key_by(df: DataFrame, key: Column | str, partitions: int | None = None, name: str = "key") -> DataFrame:
    """Bring rows with equal keys together: add ``key`` and hash-partition on it.

    After this every key lives in exactly one partition, in arrival order within it, so a
    later ``mapInPandas`` or per-partition writer sees each key in one place. Grouped
    operators (``groupBy``, joins, keyed windows) do this implicitly; call it only when a
    following step needs the co-location itself.
    """
    k = F.col(key) if isinstance(key, str) else key
    keyed = df.withColumn(name, k)
    if partitions:
        return keyed.repartition(partitions, name)
    return keyed.repartition(name)


def connect(left: DataFrame, left_value: Column, right: DataFrame, right_value: Column,
            left_side: str, right_side: str, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Map two differently typed inputs to one string type and merge them, keeping duplicates."""
    a = left.select(F.lit(left_side).alias("side"), *keep, left_value.cast("string").alias("value"))
    b = right.select(F.lit(right_side).alias("side"), *keep, right_value.cast("string").alias("value"))
    return a.unionByName(b)


def tokenize(df: DataFrame, line: str = "value", keep: Sequence[str] = ("seq",), token: str = "token") -> DataFrame:
    """One row per space-separated token of each line, with its 0-based ``pos``."""
    return flat_map(df, space_tokens(line), keep, token)


def characters(df: DataFrame, line: str = "value", keep: Sequence[str] = ("seq",), name: str = "ch") -> DataFrame:
    """One row per Unicode code point of each line, with its 0-based ``pos``."""
    return flat_map(df, code_points(line), keep, name)
