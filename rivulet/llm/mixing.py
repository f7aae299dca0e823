"""Mix sources to target weights by Poisson replication.

Each document is repeated as often as a Poisson variable says whose mean is its source's
target rate. The variable comes from inverting the distribution at a number hashed from the
seed and the document, so a recomputed task repeats the same documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import scratch_path

SEED = 17
_UNIT_BITS = 53


def poisson_steps(mean: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... until a double can rise no further."""
    steps, total, k = [], 0.0, 0
    while mean > 0:
        term = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if k > mean and total + term == total:
            break
        total += term
        steps.append(min(total, 1.0))
        k += 1
    return steps


def _unit(seed: int, *parts: str) -> Column:
    """A number in [0, 1) hashed from the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 64 - _UNIT_BITS) / F.lit(float(1 << _UNIT_BITS))


def mix_sources(docs: DataFrame, weights: dict[str, float], other_weight: float = 0.0, total: float | None = None,
                doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = SEED, temper: float = 1.0) -> DataFrame:
    """Rows of ``docs`` repeated to the target mix and shuffled over the whole result.

    ``weights`` gives the share of each named source in the output and ``other_weight`` that
    of all remaining sources and null together. Those divide it in proportion to their sizes
    to the power ``temper``: 1 keeps their proportions, 0 makes them equally large. Shares are
    scaled to sum to one over the sources that are present. ``total`` is the mean output size
    (default: the input's). Only one total for each named source reaches the driver. Columns
    stay as they are, and copies keep their ``doc_id``. Equal rows are drawn alike; empty
    texts count like others. The table of rates is written first, so that Spark knows its size
    when it picks a join: as a rule the documents are shuffled once, into their new order.
    """
    if not weights and not other_weight or min([other_weight, *weights.values()]) < 0:
        raise ValueError("weights must not be negative and one must be above zero")
    sizes = docs.groupBy(F.col(source).alias(source)).agg(F.count("*").alias("_size")).checkpoint()
    named, tempered = F.when(F.col(source).isin(list(weights)), F.col(source)), F.pow("_size", F.lit(temper))
    sums = {r[0]: (r[1], r[2]) for r in sizes.groupBy(named.alias("named")).agg(F.sum("_size"), F.sum(tempered)).collect()}  # a row per weight, and one for the rest
    shares = {s: w for s, w in [*weights.items(), (None, other_weight)] if s in sums}
    rows, scale = sum(n for n, _ in sums.values()), sum(shares.values())

    target = F.lit(0.0)  # rows for each unit of tempered size
    for s, w in shares.items():
        if w:
            target = F.when(named.eqNullSafe(F.lit(s)), (total if total is not None else rows) * w / scale / sums[s][1]).otherwise(target)
    steps, drawn, of_source, written = *(_fresh(docs, name) for name in ("steps", "drawn", "of_source")), scratch_path(docs.sparkSession, "rates")
    sizes.select(F.col(source).alias(of_source), F.udf(lambda mean: poisson_steps(mean), "array<double>")(target * tempered / F.col("_size")).alias(steps)).write.parquet(written)
    rates = docs.sparkSession.read.parquet(written)
    docs_drawn = docs.withColumn(drawn, _unit(seed, doc_id, text)).join(rates, F.col(source).eqNullSafe(F.col(of_source)), "left")
    copies = F.size(F.filter(steps, lambda p: p <= F.col(drawn)))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    copy, place = _fresh(docs, "copy"), _fresh(docs, "place")
    return (docs_drawn.select(*columns, F.posexplode(F.array_repeat(F.lit(True), copies)).alias(copy, _fresh(docs, "kept")))
            .withColumn(place, F.xxhash64(F.lit(seed + 1), doc_id, text, copy))
            .repartition(place).sortWithinPartitions(place).select(*columns))


def _fresh(df: DataFrame, name: str) -> str:
    while name in df.columns:
        name = f"_{name}"
    return name
