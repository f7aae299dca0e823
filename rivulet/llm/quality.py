"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Each language and source gets its own centre and covariance by minimum covariance
determinant: starting from medians, repeated concentration steps re-estimate both from the
part of the documents that lies closest. A document far from its group by Mahalanobis
distance is rejected. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rivulet.operators.lookup import spread_lookup

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

CORE_SHARE = 0.75        # part of a group that the concentration steps keep
STEPS = 3
CUTOFF = 45.0            # squared distance; beyond any quantile that a clean group reaches
MIN_ROWS = 20            # smaller groups are judged with all documents together
#: The statistics that are judged, each with the least standard deviation it is granted. For the
#: symbols it is so large that a single one among 40 characters, a text of ten short words, passes;
#: where the counting noise is larger, that holds.
VECTOR = {"length_z": 0.5, "symbol_root": 0.025, "line_root": 0.1, "repeat_root": 0.1}
AXES = list(VECTOR)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that occurs at least twice."""
    def covered(windows: Column) -> Column:
        def spans(ranked: Column) -> Column:
            twice = F.filter(ranked, lambda x, i: (F.get(ranked, i - 1)["h"] == x["h"]) | (F.get(ranked, i + 1)["h"] == x["h"]))
            return _let(F.array_sort(F.transform(twice, lambda x: x["at"])), lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS)))),
                F.lit(0), lambda total, n: total + n))
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(ranked, spans))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
                          lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(_let(windows, covered))


def text_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """Counts per document: words, characters, symbols, repeated lines and repeated words.

    A null or blank text has zero everywhere.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    line_counts = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.select(
        *keep, F.inline(F.array(F.struct(
            counts.alias("words"), line_counts.alias("lines"),
            F.length(F.translate(body, SPACE, "")).cast("long").alias("word_chars"),
            (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols")))),
    ).select(*keep, "words.n_words", "word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words", "lines.n_lines")


def base_failed() -> Column:
    """Too short, or more than a fifth of the words repeated in windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _least_variance(axis: str, symbol_noise: Column) -> Column:
    """The variance that an axis has at least, even if the core of a group hardly varies.

    Clean documents hold next to no symbols, so their own spread says little. What chance
    adds to the root of a share follows from the length of the texts.
    """
    least = F.lit(VECTOR[axis] ** 2)
    return F.greatest(least, symbol_noise) if axis == "symbol_root" else least


def _vector(stats: DataFrame, groups: list[str]) -> DataFrame:
    """Transform counts so that short and long documents of one kind have a like spread."""
    mean = stats.filter(~F.col("base_failed")).groupBy(*groups).agg(
        (F.sum("word_chars") / F.sum("n_words")).alias("group_length"))
    n = F.greatest(F.col("n_words"), F.lit(1))
    root = lambda part, whole: F.sqrt(F.col(part) / F.greatest(whole, F.lit(1)))
    return (spread_lookup(stats, mean, groups, "doc_id")
            .withColumn("length_z", F.coalesce((F.col("word_chars") / n - F.col("group_length")) / F.sqrt(0.04 + 10 / n), F.lit(0.0)))
            .withColumn("symbol_root", root("n_symbols", F.col("word_chars")))
            .withColumn("symbol_noise", 0.25 / F.greatest(F.col("word_chars"), F.lit(1)))  # variance of the root of a Poisson share
            .withColumn("line_root", root("n_dup_lines", F.col("n_lines")))
            .withColumn("repeat_root", root("n_repeat_words", n))
            .drop("group_length"))


def _inverse(moments: DataFrame, groups: list[str]) -> DataFrame:
    """Centre ``m_<axis>`` and inverse covariance ``q_<i>_<j>`` from sums, by elimination."""
    size = len(AXES)
    out = moments.select(*groups, *[(F.col(f"s_{a}") / F.col("n")).alias(f"m_{a}") for a in AXES],
                         *[(F.col(f"s_{i}_{j}") / F.col("n") - F.col(f"s_{AXES[i]}") / F.col("n") * F.col(f"s_{AXES[j]}") / F.col("n")
                            + (_least_variance(AXES[i], F.col("s_noise") / F.col("n")) if i == j else F.lit(0.0))).alias(f"a_{i}_{j}") for i in range(size) for j in range(i, size)])
    cell = lambda i, j: F.col(f"a_{min(i, j)}_{max(i, j)}")
    for k in range(size):  # sweep operator: after every pivot the matrix holds minus its inverse
        pivot = cell(k, k)
        new = {(k, k): -1 / pivot} | {(min(i, k), max(i, k)): cell(i, k) / pivot for i in range(size) if i != k} | {
            (i, j): cell(i, j) - cell(i, k) * cell(j, k) / pivot for i in range(size) for j in range(i, size) if k not in (i, j)}
        out = out.select(*groups, *[f"m_{a}" for a in AXES], *[v.alias(f"a_{i}_{j}") for (i, j), v in new.items()])
    return out


def _distance() -> Column:
    offset = [F.col(a) - F.col(f"m_{a}") for a in AXES]
    terms = [offset[i] * offset[j] * -F.col(f"a_{i}_{j}") * (1 if i == j else 2) for i in range(len(AXES)) for j in range(i, len(AXES))]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _estimates(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Minimum-covariance-determinant centre and inverse covariance of each group.

    A concentration step needs the closest part of a group. Distances fall into bins of
    constant ratio, moments are summed per bin, and the nearest bins that hold the core
    share give the next estimate, so a step is one aggregation however large the group.
    """
    size = range(len(AXES))
    names = ["s_noise"] + [f"s_{a}" for a in AXES] + [f"s_{i}_{j}" for i in size for j in size if i <= j]
    values = [F.col("symbol_noise")] + [F.col(a) for a in AXES] + [F.col(AXES[i]) * F.col(AXES[j]) for i in size for j in size if i <= j]
    start = rows.groupBy(*groups).agg(F.count("*").alias("n"), F.avg("symbol_noise").alias("noise"), *[F.percentile_approx(a, 0.5).alias(f"m_{a}") for a in AXES])
    fit = start.filter(F.col("n") >= MIN_ROWS).select(
        *groups, *[f"m_{a}" for a in AXES], *[(-1 / _least_variance(AXES[i], F.col("noise")) if i == j else F.lit(0.0)).alias(f"a_{i}_{j}") for i in size for j in size if i <= j])
    for _ in range(STEPS):
        binned = (spread_lookup(rows, fit, groups, "doc_id").filter(F.col(f"m_{AXES[0]}").isNotNull())
                  .withColumn("bin", F.floor(8 * F.log(F.greatest(_distance(), F.lit(0.0)) + 1e-3)))
                  .groupBy(*groups, "bin").agg(F.count("*").alias("n"), *[F.sum(v).alias(k) for k, v in zip(names, values)]))
        whole = W.partitionBy(*groups) if groups else W.partitionBy(F.lit(0))
        before = whole.orderBy("bin").rowsBetween(W.unboundedPreceding, -1)
        core = binned.withColumn("inner", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn("all", F.sum("n").over(whole))
        fit = _inverse(core.filter(F.col("inner") < CORE_SHARE * F.col("all")).groupBy(*groups)
                       .agg(*[F.sum(c).alias(c) for c in ["n", *names]]), groups).checkpoint()
    return fit


def judge_quality(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Statistics, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs``.

    Null groups form a group of their own. A group with fewer than ``MIN_ROWS`` usable
    documents is judged with all documents together, and kept if those are fewer. Repeated rows are judged alike; an empty table gives an empty result.
    """
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *[F.col(g).alias(f"group_{i}") for i, g in enumerate(groups)])
    keys = [f"group_{i}" for i in range(len(groups))]
    stats = text_statistics(chosen, keep=("doc_id", *keys)).withColumn("base_failed", base_failed()).checkpoint()
    judged = stats.withColumn("distance", F.lit(None).cast("double"))
    for level in (keys, []):
        rows = _vector(judged, level).checkpoint()
        fit = _estimates(rows.filter(~F.col("base_failed")).select("doc_id", *level, "symbol_noise", *AXES), level)
        judged = (spread_lookup(rows, fit, level, "doc_id")
                  .withColumn("distance", F.coalesce("distance", _distance())).select(*judged.columns))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"), "distance")
