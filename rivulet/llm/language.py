"""Language identification of texts that may mix languages.

A model holds how likely each short byte sequence is in each language. For a document,
expectation-maximisation finds the proportions of the languages that best explain its
stretches of text, and the set of languages is chosen by likelihood less a penalty for every
further language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import Words, text_slices

GRAM_BYTES = 4
GRAM_BITS = 15
STRETCH_WORDS = 8
EM_STEPS = 12
#: What a further language must add to a document's log-likelihood, per log of its stretches.
PENALTY = 3.0
#: A stretch's grams overlap, so its log-likelihood counts for less than their sum.
OVERLAP = 1.0 / GRAM_BYTES

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """A bucket for the byte sequence that ends at each position."""
    codes = _FOLD[data]
    out = np.zeros(len(codes), np.uint32)
    for back in range(GRAM_BYTES):
        out[back:] += codes[: len(codes) - back] * np.uint32((0x9E3779B1 * (2 * back + 1) ** 3) & 0xFFFFFFFF)
    out ^= out >> np.uint32(15)
    return (out * np.uint32(0x85EBCA6B)) >> np.uint32(32 - GRAM_BITS)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Log-probability of every gram bucket per language, from all rows with a language.

    Every task adds up one row of counts per language before the shuffle. The model has
    2**15 numbers per language, which is all that reaches the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch):
                words = Words(part.column(0))
                names, which = np.unique(np.asarray(part.column(1).to_pylist(), object).astype(str), return_inverse=True)
                owner = np.repeat(which, np.diff(words.offsets))
                counted = np.bincount(owner * (1 << GRAM_BITS) + _grams(words.data), minlength=len(names) << GRAM_BITS)
                for name, row in zip(names.tolist(), counted.reshape(len(names), -1)):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.record_batch([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(row[seen], pa.int64())],
                                  ["lang", "gram", "n"])

    counts = (docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
              .mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    table = counts.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("gram", "n"))).alias("row")).select("lang", "row.gram", "row.n").toPandas()
    model = {}
    for name, grams, n in sorted(table.itertuples(index=False, name=None)):
        row = np.full(1 << GRAM_BITS, 0.5)
        row[np.asarray(grams)] += np.asarray(n)
        model[name] = np.log(row / row.sum()).astype(np.float32)
    return model


def _fit(likelihood: np.ndarray, first: np.ndarray, owner: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood per document over its allowed languages, by EM."""
    share = allowed / allowed.sum(1, keepdims=True)
    n = np.bincount(owner, minlength=len(first))[:, None]
    for _ in range(EM_STEPS):
        part = likelihood * share[owner]
        part /= part.sum(1, keepdims=True)
        share = np.add.reduceat(part, first) / n
    total = np.log((likelihood * share[owner]).sum(1))
    return share, np.add.reduceat(total, first)


def mixture(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language proportions per document, zero outside the chosen set.

    ``scores`` has a row of log-likelihoods per stretch of text; ``first`` is each
    document's first row. Sets are tried in order of the proportions that all languages
    together give: the leading one, the leading two, and so on.
    """
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(scores))))
    likelihood = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -60.0))
    everything, _ = _fit(likelihood, first, owner, np.ones((len(first), scores.shape[1])))
    rank = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1)
    price = PENALTY * np.log(np.bincount(owner) + 1.0)
    best, chosen = np.full(len(first), -np.inf), np.zeros_like(everything)
    for size in range(1, scores.shape[1] + 1):
        share, value = _fit(likelihood, first, owner, (rank < size).astype(float))
        value = value - (size - 1) * price
        better = value > best
        best[better], chosen[better] = value[better], share[better]
    return chosen


def identify_languages(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``lang_pred``, ``score`` and ``languages`` for every row.

    ``languages`` maps each language of the chosen set to its proportion and ``lang_pred``
    is the largest, with its proportion as ``score``. A null text, a text without a letter
    and any text under an empty model give ``und``, 0.0 and an empty map.
    """
    names, table = list(model), np.stack(list(model.values())) if model else np.zeros((0, 1))
    chosen = docs.select(F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
                         F.struct(F.lit(0).alias("_"), *[c for c in keep if c != text]).alias("row"))
    result = chosen.schema["row"].dataType

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = Words(part.column(0))
                lettered = part.column(1).to_numpy(zero_copy_only=False) & (words.counts() > 0) & bool(names)
                found = [("und", 0.0, [])] * part.num_rows
                if lettered.any():
                    local = np.arange(len(words.starts)) - np.repeat(words.first[:-1], words.counts())
                    heads = np.flatnonzero(local % STRETCH_WORDS == 0)
                    grams = _grams(words.data)
                    scores = np.stack([np.add.reduceat(row[grams], words.starts[heads]) for row in table], 1).astype(float) * OVERLAP
                    first = np.searchsorted(heads, words.first[:-1][words.counts() > 0])
                    shares = mixture(scores, first)
                    for i, share in zip(np.flatnonzero(words.counts() > 0).tolist(), shares):
                        if lettered[i]:
                            top = int(share.argmax())
                            found[i] = names[top], float(min(share[top], 1.0)), [(names[k], float(share[k])) for k in np.flatnonzero(share > 0)]
                pred, score, languages = zip(*found)
                yield pa.record_batch([part.column(0) if text in keep else pa.nulls(part.num_rows, pa.string()), part.column(2), pa.array(pred, pa.string()), pa.array(score, pa.float64()),
                                       pa.array(languages, pa.map_(pa.string(), pa.float64()))], ["text", "row", "lang_pred", "score", "languages"])

    schema = f"text string, row {result.simpleString()}, lang_pred string, score double, languages map<string,double>"
    return chosen.mapInArrow(predict, schema).select(
        *[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in keep], "lang_pred", "score", "languages")
