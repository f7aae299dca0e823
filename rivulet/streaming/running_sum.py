"""Streaming keyed running sum: one output row per input row, with per-key state.

Spark's streaming aggregations emit once per key per micro-batch, and ordered window
functions are not allowed on streams, so the per-row running sum keeps its own state with
``applyInPandasWithState``: per key, the first row's ``ts`` and the sum so far. Within a
micro-batch a key's rows are sorted by ``seq`` (pandas chunks of a key arrive unordered).
The state is checkpointed, so a restart continues each key's sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "seq long, id string, ts long, vc long"
STATE_SCHEMA = "first_seq long, first_ts long, total long, has_total boolean"


def _advance(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
    if state.exists:
        first_seq, first_ts, total, has_total = state.get
    else:
        first_seq, first_ts, total, has_total = None, None, 0, False
    head = rows.iloc[0]
    if first_seq is None or head["seq"] < first_seq:
        first_seq = int(head["seq"])
        first_ts = int(head["ts"]) if head["has_ts"] else None
    running = rows["vc"].cumsum() + int(total)
    seen = rows["has_vc"].cummax() | has_total
    out = pd.DataFrame({
        "seq": rows["seq"].values,
        "id": rows["id"].values,
        "ts": pd.array([first_ts] * len(rows), dtype="Int64"),
        "vc": pd.arrays.IntegerArray(running.to_numpy(), ~seen.to_numpy(dtype=bool)),
    })
    state.update((first_seq, first_ts, int(running.iloc[-1]), bool(seen.iloc[-1])))
    yield out


def running_sum(readings: DataFrame) -> DataFrame:
    """Per reading with a non-null id: ``seq, id, ts`` (of the key's first row) and the sum so far."""
    # Nulls travel as flags: pandas would turn a column with nulls into floats, which lose digits.
    whole = [F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in ("ts", "vc")]
    keyed = readings.filter(readings["id"].isNotNull()).select(
        "seq", "id", *whole, F.col("ts").isNotNull().alias("has_ts"), F.col("vc").isNotNull().alias("has_vc"))
    return keyed.groupBy("id").applyInPandasWithState(
        _advance, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
