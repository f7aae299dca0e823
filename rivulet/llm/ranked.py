"""Ranked lexical search: the best documents for each query, without scoring most of the others.

Documents are read once and leave postings: how often they hold which asked term. Spark deals
them into small indexes of consecutive documents. In an index every term has a posting list in
document order with a sparse table, which gives the highest impact in any range of the list and
where it stands. Queries then search intervals of documents, best first:

* the highest impacts of a query's terms inside an interval sum up to a bound on every score in it;
* the interval with the highest bound is split at its document of highest impact, which is scored;
* an interval whose bound cannot enter the best ``k`` is dropped with all its documents.

Scores are whole numbers, so they do not depend on the order of summation. Each task carries its
best scores from index to index, and Spark merges the tasks' results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import StructType

from rivulet.llm.words import PUNCTUATION, Words, text_slices
from rivulet.session import scratch_path

#: Distinct terms looked for at once. More queries than that take further passes over the documents.
TERMS_AT_ONCE = 1 << 16
#: Postings of one index; its sparse tables take about a hundred bytes for each.
INDEX_POSTINGS = 1 << 19
#: Intervals split at once: few at first, then more while the search goes on.
FIRST_SPLITS, MOST_SPLITS = 16, 1024
#: Parts in which a query's results are merged before they meet.
MERGE_PARTS = 64

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


class Query(NamedTuple):
    number: int
    item: object
    terms: np.ndarray   # places in the block's term list
    repeats: np.ndarray


class Terms:
    """A sorted list of terms that finds the words equal to one of them."""

    def __init__(self, terms: list[str]):
        words = Words(pa.array(terms, pa.string()), gaps=PUNCTUATION)
        order = np.argsort(words.hashes())
        self.terms = [terms[i] for i in order]
        self.words = Words(pa.array(self.terms, pa.string()), gaps=PUNCTUATION)
        self.hashes = self.words.hashes()

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The words that are terms, and which terms they are. Equal hashes are checked byte by byte."""
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        size = words.ends - words.starts
        found = np.flatnonzero((self.hashes[at] == hashes) & (size == (self.words.ends - self.words.starts)[at]))
        if not len(found):
            return found, found
        at, size = at[found], size[found]
        begins = np.cumsum(size) - size
        inside = np.arange(size.sum()) - np.repeat(begins, size)
        differs = _FOLDED[words.data[np.repeat(words.starts[found], size) + inside]] != self.words.data[np.repeat(self.words.starts[at], size) + inside]
        same = ~np.logical_or.reduceat(differs, begins)
        return found[same], at[same]


def query_blocks(items: DataFrame) -> Iterator[tuple[list[Query], Terms]]:
    """Queries with their terms, as many at a time as ask for about ``TERMS_AT_ONCE`` terms.

    ``items`` has item and text. Only one block is on the driver at a time.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.split(F.translate("text", upper, lower), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    asked: list[tuple[int, object, Counter]] = []
    places: dict[str, int] = {}

    def block() -> tuple[list[Query], Terms]:
        terms = Terms(list(places))
        number = {term: i for i, term in enumerate(terms.terms)}
        return [Query(n, item, np.array([number[t] for t in counted], np.int64), np.array(list(counted.values()), np.int64))
                for n, item, counted in asked], terms

    for n, row in enumerate(items.select("item", F.filter(words, lambda w: w != "").alias("terms")).toLocalIterator()):
        counted = Counter(row["terms"] or ())
        if not counted:
            continue
        if places and len(places) + len(counted) > TERMS_AT_ONCE:
            yield block()
            asked, places = [], {}
        asked.append((n, row["item"], counted))
        places.update(dict.fromkeys(counted, 0))
    if asked:
        yield block()


def postings(docs: DataFrame, terms: Terms) -> DataFrame:
    """``doc_id, n_terms, terms, times``: all terms of a document counted, and how often it holds the asked ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = Words(part.column(1), fold_case=True, gaps=PUNCTUATION)
                found, at = terms.find(words)
                keys, times = np.unique(words.text_of_word()[found] * len(terms.terms) + at, return_counts=True)
                bounds = pa.array(np.searchsorted(keys, np.arange(part.num_rows + 1) * len(terms.terms)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(v.astype(np.int32))) for v in (keys % len(terms.terms), times)]
                yield pa.record_batch([part.column(0), pa.array(words.counts().astype(np.int64)), *lists], ["doc_id", "n_terms", "terms", "times"])

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("n_terms bigint, terms array<int>, times array<int>").fields])
    return docs.select("doc_id", "text").mapInArrow(count, schema)


class Scoring(NamedTuple):
    """Whole-number weights: of a term by how few documents hold it, of a document by its length."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        size = 75 + 25 * length * self.documents // self.terms
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * size))


class Index:
    """Posting lists of a run of documents, one after the other, with their range-maximum table."""

    def __init__(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        """``ids`` ascend; ``owner`` is the place in ``ids`` of each posting's document."""
        self.ids, self.stride = ids, len(ids)
        keys = term * self.stride + owner
        order = np.argsort(keys)
        self.keys, self.impact = keys[order], impact[order]
        self.bounds = np.searchsorted(self.keys, np.arange(n_terms + 1) * self.stride)
        # An entry holds impact and place, so that the maximum also says where it stands.
        self.place_bits = max(len(keys), 1).bit_length()
        levels = [(self.impact << self.place_bits) | np.arange(len(keys))]
        longest = int(np.diff(self.bounds).max(initial=1))
        for level in range(1, longest.bit_length()):
            below, half = levels[-1], 1 << (level - 1)
            levels.append(np.append(np.maximum(below[:-half], below[half:]), below[-half:]))
        self.highest = np.stack(levels)

    def range_maximum(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The highest entry of each range of postings, 0 for empty ranges."""
        size = end - begin
        level = np.frexp(np.maximum(size, 1))[1] - 1
        begin = np.minimum(begin, self.highest.shape[1] - 1)
        return np.where(size > 0, np.maximum(self.highest[level, begin], self.highest[level, np.maximum(end - (1 << level), 0)]), 0)


class Best:
    """The ``k`` highest scores so far, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]

    def may_enter(self, bound: np.ndarray, least_id: np.ndarray) -> np.ndarray:
        if len(self.scores) < self.k:
            return bound > 0
        return (bound > self.scores[-1]) | ((bound == self.scores[-1]) & (least_id < self.ids[-1]))


def search(index: Index, query: Query, best: Best) -> int:
    """Enter the query's best documents of the index into ``best``; returns how many were scored."""
    held = index.bounds[query.terms] < index.bounds[query.terms + 1]
    terms, repeats = query.terms[held], query.repeats[held]
    place = (1 << index.place_bits) - 1
    scored, splits = 0, FIRST_SPLITS

    def measured(first: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        """Intervals that may hold one of the best, with bound and document of highest impact."""
        tops = index.range_maximum(begin, end)
        impacts = (tops >> index.place_bits) * repeats
        bound = impacts.sum(axis=1)
        kept = np.flatnonzero(bound > 0)
        kept = kept[best.may_enter(bound[kept], index.ids[first[kept]])]
        peak = tops[kept, impacts[kept].argmax(axis=1)] & place
        return [bound[kept], index.keys[peak] % index.stride, first[kept], begin[kept], end[kept]]

    if not len(terms):
        return 0
    waiting = measured(np.zeros(1, np.int64), index.bounds[terms][None], index.bounds[terms + 1][None])
    while len(waiting[0]):
        order = np.argsort(-waiting[0], kind="stable")
        order = order[best.may_enter(waiting[0][order], index.ids[waiting[2][order]])]
        _, peak, first, begin, end = (w[order[:splits]] for w in waiting)
        rest = [w[order[splits:]] for w in waiting]
        wanted = terms * index.stride + peak[:, None]
        at = np.searchsorted(index.keys, wanted)
        hit = (at < end) & (index.keys[np.minimum(at, len(index.keys) - 1)] == wanted)
        scores = (np.where(hit, index.impact[np.minimum(at, len(index.keys) - 1)], 0) * repeats).sum(axis=1)
        best.add(scores[scores > 0], index.ids[peak[scores > 0]])
        scored += len(peak)
        after = np.minimum(peak + 1, index.stride - 1)  # past the last document the interval is empty
        halves = measured(np.concatenate([first, after]), np.concatenate([begin, at + hit]), np.concatenate([at, end]))
        waiting = [np.concatenate(pair) for pair in zip(rest, halves)]
        splits = min(2 * splits, MOST_SPLITS)
    return scored


def _indexes(batch: pa.RecordBatch, scoring: Scoring) -> Iterator[Index]:
    """Indexes of about ``INDEX_POSTINGS`` postings each from a batch of ``postings``."""
    ids, lengths = (np.asarray(batch.column(c)) for c in (0, 1))
    sizes = np.diff(np.asarray(batch.column(2).offsets))
    part = np.cumsum(sizes) // INDEX_POSTINGS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        term, times = (np.asarray(batch.column(c).slice(a, b - a).flatten()).astype(np.int64) for c in (2, 3))
        if len(term):
            rank = np.argsort(ids[a:b], kind="stable")
            owner = np.repeat(np.argsort(rank), sizes[a:b])
            yield Index(ids[a:b][rank], owner, term, scoring.impacts(term, times, np.repeat(lengths[a:b], sizes[a:b])), len(scoring.weights))


def _ranked(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = W.partitionBy("query", *group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_block(docs: DataFrame, queries: list[Query], terms: Terms, k: int, schema: StructType) -> DataFrame:
    spark = docs.sparkSession
    path = scratch_path(spark, "postings")
    postings(docs, terms).write.parquet(path)
    held = spark.read.parquet(path)
    totals = held.agg(F.count(F.when(F.col("n_terms") > 0, 1)).alias("documents"), F.sum("n_terms").alias("terms")).first()
    weights = np.full(len(terms.terms), 0, np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # TERMS_AT_ONCE rows at most
        weights[row["term"]] = math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * row["count"] + 1)))
    scoring = Scoring(totals["documents"], totals["terms"] or 1, weights)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            for index in _indexes(batch, scoring):
                for query, top in zip(queries, best):
                    search(index, query, top)
        sizes = [len(b.ids) for b in best]
        at = np.repeat(np.arange(len(queries)), sizes)
        yield pa.record_batch([pa.array([queries[i].number for i in at], pa.int64()), pa.array([queries[i].item for i in at], pa.int64()),
                               pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))], schema.names)

    return held.filter("doc_id is not null").mapInArrow(find, schema)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for every row of ``items``.

    A term is a run of letters, digits and characters beyond ASCII, with A-Z as a-z. Equal
    scores rank by ascending id. Documents without a common term are not returned, so items
    without terms have no rows, and rows of ``items`` that repeat an id are ranked one by one.
    Null and empty texts have no terms. Rows of ``docs`` without an id count in the statistics
    but are not returned; rows that repeat an id each take a rank. Ids are whole numbers.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text"))
    schema = StructType.fromDDL("query bigint, item_id bigint, doc_id bigint, score bigint")
    found = docs.sparkSession.createDataFrame([], schema)
    for queries, terms in query_blocks(items):
        found = found.union(_search_block(docs, queries, terms, k, schema))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))
    merged = _ranked(found.withColumn("part", part), k, "part").drop("rank")
    return _ranked(merged, k).select("item_id", "rank", "doc_id", "score")
