"""Running aggregates in a total order, computed without a single-task window.

``Window.orderBy(seq)`` over a whole table moves every row into one task, and
``Window.partitionBy(key).orderBy(seq)`` moves a hot key's rows into one task. Both break
at scale. :func:`running` instead cuts the integer order column into contiguous blocks:

1. within each (key, block) it runs the window, so a task sorts at most one block;
2. it reduces each (key, block) to one summary row (aggregated partially in every task
   before its small shuffle) and takes the prefix of those summaries over earlier blocks
   (a table with one row per key and block);
3. it joins that carry back on (key, block) and combines it with the in-block value.

The block width follows from the number of rows and from the span that holds all but a few of
them, so that a block holds a bounded number of rows on average however the order column is
scaled, also if single values are far off. All
keys, null included, are cut at the same places: a key with a third of all rows is spread
over as many tasks as it has blocks, and a small table is one block.
Only associative aggregates are supported: ``sum``,
``max`` and ``min`` (``max`` of a struct whose first field is the order gives "the latest
value so far"), and ``next``, the first value after a row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "__block"
_KEY = "__key"
# Rows that a block holds on average, at most.
BLOCK_ROWS = 1 << 20
# Without keys a block is the only unit of parallel work, so smaller ones are worth a task.
_LEAST_ROWS = 1 << 10
# Share of the rows at either end of the order that has no say in the width of a block.
TAIL = 0.01


def choose_block_width(df: DataFrame, order: str, block_rows: int = BLOCK_ROWS, spread: bool = True) -> tuple[int, int]:
    """Pick (width, origin) so that a block of the order column holds about ``block_rows`` rows or fewer.

    Reads only the order column (quantiles and row count). ``spread`` asks for a few blocks per
    core where there are rows enough.
    """
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(order).alias("n"),
                 F.percentile_approx(order, [TAIL, 1 - TAIL], 10_000).alias("most")).first()
    if row is None or row["lo"] is None:
        return 1, 0
    blocks = -(-row["n"] // block_rows)
    if spread:
        blocks = max(blocks, min(4 * df.sparkSession.sparkContext.defaultParallelism, row["n"] // _LEAST_ROWS))
    span = int(row["hi"]) - int(row["lo"]) + 1
    if blocks > 1:  # values far off get blocks of their own, in place of stretching all others
        low, high = map(int, row["most"])
        span = min(span, math.ceil((high - low + 1) / (1 - 2 * TAIL)))
    return max(1, -(-span // max(blocks, 1))), int(row["lo"])


def block_of(order: str, width: int, origin: int = 0) -> Column:
    """The block number of an integer order column: (order - origin) div width."""
    return F.expr(f"({order} - ({origin})) div {int(width)}")


def _following(column: str, keys: Sequence[str], *order: str) -> Column:
    """The first value of a column in later rows that is not null."""
    return F.expr(f"lead({column}) ignore nulls").over(Window.partitionBy(*keys).orderBy(*order))


def running(
    df: DataFrame,
    order: str,
    aggs: dict[str, tuple],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    block_width: int | None = None,
    block_origin: int | None = None,
    tiebreak: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over ``order`` (per ``keys`` if given) to ``df``.

    ``aggs`` maps an output column to ``(kind, column)`` with kind ``sum``, ``max`` or
    ``min``, or to ``(kind, value, ordering)`` with kind ``last`` or ``first``: the value
    of the row with the greatest (least) non-null ordering so far, a null value included.
    Those also add ``<name>_at``, the ordering found (null when no row qualified). They
    keep fixed-width buffers, so Spark aggregates them with hash aggregation where a
    ``max`` over a struct would fall back to sorting. ``("next", name)`` looks ahead: it gives
    the first value of the column ``name`` in later rows that is not null. ``inclusive`` decides whether a row's own value counts (``False`` gives "over
    earlier rows only"). Rows whose key is null are treated as their own key group.
    A ``sum``, ``max``, ``min`` or ``next`` cannot be taken of a key column.
    ``order`` must be an integer column; rows with equal ``order`` are ordered by the
    ``tiebreak`` columns, and (order, tiebreak) must be unique within a key for a
    deterministic result. Equal order values always share a block. ``block_width`` fixes the
    order values per block; otherwise it follows from ``block_rows``. ``bounds_from`` is a
    cheaper DataFrame whose ``order`` column spans the same range (such as the raw table a
    filtered or aggregated ``df`` came from); the block width is measured on it instead of
    recomputing ``df``.
    """
    keys = list(keys)
    if block_width is None:
        block_width, origin = choose_block_width(df if bounds_from is None else bounds_from, order, block_rows, spread=not keys)
    else:
        origin = 0 if block_origin is None else block_origin
    # One struct column carries the key: it partitions the window and joins the carry with
    # plain equality (null fields compare equal inside a struct), so the big side keeps the
    # window's partitioning instead of being shuffled again for a null-safe join.
    part = [_KEY, _BLOCK] if keys else [_BLOCK]
    blocked = df.withColumn(_BLOCK, block_of(order, block_width, origin))
    if keys:
        blocked = blocked.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
    pairs = {n: spec for n, spec in aggs.items() if spec[0] in ("last", "first")}
    plain = {n: spec for n, spec in aggs.items() if spec[0] not in ("last", "first")}
    # Plain aggregates take their columns as they are, since a copy would be shuffled and sorted too.
    value_cols = {f"__v_{name}": spec[1] for name, spec in pairs.items()}
    value_cols.update({f"__o_{name}": spec[2] for name, spec in pairs.items()})
    # The key columns travel inside the struct only.
    blocked = blocked.withColumns(value_cols).drop(*keys)

    frame_end = Window.currentRow if inclusive else -1
    in_block = Window.partitionBy(*part).orderBy(order, *tiebreak).rowsBetween(Window.unboundedPreceding, frame_end)
    reducers = {"sum": F.sum, "max": F.max, "min": F.min,
                "next": lambda name: F.min_by(name, F.when(F.col(name).isNotNull(), F.struct(order, *tiebreak)))}
    pick = {"last": (F.max_by, F.max), "first": (F.min_by, F.min)}
    within_cols = {f"__w_{n}": _following(v, part, order, *tiebreak) if k == "next" else reducers[k](v).over(in_block)
                   for n, (k, v) in plain.items()}
    for n, (k, *_) in pairs.items():
        by, extreme = pick[k]
        within_cols[f"__w_{n}"] = by(F.col(f"__v_{n}"), F.col(f"__o_{n}")).over(in_block)
        within_cols[f"__wo_{n}"] = extreme(F.col(f"__o_{n}")).over(in_block)
    within = blocked.withColumns(within_cols)

    summary_aggs = [reducers[k](v).alias(f"__t_{n}") for n, (k, v) in plain.items()]
    for n, (k, *_) in pairs.items():
        by, extreme = pick[k]
        summary_aggs += [by(F.col(f"__v_{n}"), F.col(f"__o_{n}")).alias(f"__t_{n}"),
                         extreme(F.col(f"__o_{n}")).alias(f"__to_{n}")]
    summary = blocked.groupBy(*part).agg(*summary_aggs)
    earlier = Window.partitionBy(*part[:-1]).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [(_following(f"__t_{n}", part[:-1], _BLOCK) if k == "next" else reducers[k](F.col(f"__t_{n}")).over(earlier)).alias(f"__c_{n}")
                  for n, (k, _) in plain.items()]
    for n, (k, *_) in pairs.items():
        by, extreme = pick[k]
        carry_cols += [by(F.col(f"__t_{n}"), F.col(f"__to_{n}")).over(earlier).alias(f"__c_{n}"),
                       extreme(F.col(f"__to_{n}")).over(earlier).alias(f"__co_{n}")]
    carry = summary.select(*part, *carry_cols)
    joined = within.join(carry, part, "left")

    outputs = {k: F.col(_KEY)[k] for k in keys}
    for name, (kind, *_) in aggs.items():
        w, c = F.col(f"__w_{name}"), F.col(f"__c_{name}")
        if kind == "sum":
            outputs[name] = F.when(w.isNull() & c.isNull(), F.lit(None)).otherwise(
                F.coalesce(w, F.lit(0)) + F.coalesce(c, F.lit(0)))
        elif kind == "max":
            outputs[name] = F.greatest(w, c)
        elif kind == "min":
            outputs[name] = F.least(w, c)
        elif kind == "next":
            outputs[name] = F.coalesce(w, c)
        else:
            wo, co = F.col(f"__wo_{name}"), F.col(f"__co_{name}")
            better = (wo >= co) if kind == "last" else (wo < co)
            use_within = wo.isNotNull() & (co.isNull() | better)
            outputs[name] = F.when(use_within, w).otherwise(c)
            outputs[f"{name}_at"] = F.when(use_within, wo).otherwise(co)
    return joined.withColumns(outputs).select(*dict.fromkeys([*df.columns, *outputs]))
