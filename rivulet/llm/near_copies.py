"""Near copies: an exact Jaccard join of word-shingle sets, filtered under several orders.

If two sets are similar enough, then under any common order of all tokens their first few
tokens (the prefix) share one. The rarer the first tokens, the fewer sets meet:

1. In the first order the tokens of one hash range come first, rare before frequent. Only
   this range is counted over the corpus. A set whose prefix holds nothing but its own tokens
   has no partner. Most sets end here.
2. For the sets that are left, all tokens are counted, and two further orders, rare before
   frequent with ties broken by different hashes, must both give a common prefix token.
3. What passes is compared in full. Inside a bucket every set is first compared with one
   leader, the set with the smallest share of tokens of its own. Once those links have joined
   a large group, only pairs across components are left to compare.

A token stands in a set once, so no token can hold more than a small part of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rivulet.llm.components import smallest_reachable
from rivulet.llm.words import Words, mix, sequence_hashes, text_slices


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words is one shingle."""
    hashes = words.hashes()
    runs = sequence_hashes(hashes, size)
    sets = []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a: b - size + 1]))
        else:
            sets.append(mix(sequence_hashes(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else hashes[:0])
    return sets


def _set_id(tokens: np.ndarray) -> int:
    return int(mix(tokens ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).astype(np.int64))


def _prefix(n, percent: int):
    """How many first tokens must hold a common one, for numbers, arrays and columns."""
    if isinstance(n, Column):
        return n - F.ceil(n * percent / 100) + 1
    return n + (-n * percent // 100) + 1


def _extract(docs: DataFrame, shingle: int, schema: str, emit) -> DataFrame:
    """Run ``emit(ids, sets)``, which returns the columns of ``schema``, over slices of documents."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.record_batch(emit(part.column(0), shingle_sets(Words(part.column(1), fold_case=True), shingle)), names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _parity(tokens: np.ndarray) -> list[int]:
    """Whether each of 256 hash buckets holds an odd number of tokens.

    Two sets differ in at least as many tokens as these bits differ.
    """
    return np.packbits(np.bincount((tokens & np.uint64(255)).astype(np.int64), minlength=256) & 1).view(np.int64).tolist()


def _describe(ids: pa.Array, sets: list[np.ndarray]) -> list[pa.Array]:
    return [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_id, sets), pa.int64()),
            pa.array(map(_parity, sets), pa.list_(pa.int64()))]


#: The first order only asks whether a token occurs elsewhere; 48 bits answer that in less space,
#: and a chance match merely keeps a set for the next order.
SHORT_TOKEN = np.uint64((1 << 48) - 1)


def _first_range(percent: int):
    share = np.uint64(int((1.05 - percent / 100) * 2 ** 64))  # a little more than any prefix takes

    def emit(ids: pa.Array, sets: list[np.ndarray]) -> list[pa.Array]:
        sizes = np.array([len(s) for s in sets], np.int64)
        taken = np.maximum([np.searchsorted(s, share) for s in sets], np.where(sizes > 0, _prefix(sizes, percent), 0))
        tokens = np.concatenate([s[:k] for s, k in zip(sets, taken)]) if len(sets) else np.zeros(0, np.uint64)
        spare = (taken - _prefix(sizes, percent)).astype(np.int32)
        return [pa.array(np.repeat(np.array([_set_id(s) for s in sets], np.int64), taken)),
                pa.array(np.repeat(spare, taken)), pa.array((tokens & SHORT_TOKEN).astype(np.int64))]

    return emit


def _all_tokens(ids: pa.Array, sets: list[np.ndarray]) -> list[pa.Array]:
    sizes = [len(s) for s in sets]
    tokens = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return [pa.array(np.repeat(np.asarray(ids), sizes)), pa.array(np.repeat(np.array([_set_id(s) for s in sets], np.int64), sizes)),
            pa.array(np.repeat(np.array(sizes, np.int32), sizes)), pa.array(tokens.view(np.int64))]


def _ordered(salt: int) -> Column:
    """The first prefix tokens of ``shared``, rare before frequent, ties by a salted hash."""
    keyed = F.transform("shared", lambda x: F.struct(x["df"].alias("df"), F.xxhash64(x["token"], F.lit(salt)).alias("tie"), x["token"].alias("token")))
    return F.transform(F.slice(F.sort_array(keyed), F.lit(1), F.col("prefix")), lambda x: x["token"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a prefix token under the second order and are similar in full."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("second").alias(f"second_{name}"),
                                    F.transform("shared", lambda x: x["token"]).alias(f"tokens_{name}"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").filter(F.arrays_overlap("second_a", "second_b"))
            .filter((100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"))


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    A-Z count as a-z. Two texts link if their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest id reachable over links, the
    row's own included. Null, empty and blank texts have no shingles and link with nothing.
    Rows without an id are reported with a null component and link with nothing. Rows that
    repeat an id share the smallest component of their texts' links; one without shingles
    keeps its own id.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = _extract(docs, shingle, "doc_id bigint, n_shingles bigint, set_id bigint, parity array<bigint>", _describe).checkpoint()
    nodes = described.filter("doc_id is not null and n_shingles > 0").groupBy("set_id", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.first("parity").alias("parity")).checkpoint()

    by_token = W.partitionBy("token")
    elsewhere = F.min("set_id").over(by_token) != F.max("set_id").over(by_token)
    first = (_extract(docs.filter("doc_id is not null"), shingle, "set_id bigint, spare int, token bigint", _first_range(percent))
             .withColumn("elsewhere", elsewhere).filter("elsewhere").groupBy("set_id").agg(F.count("*").alias("met"), F.max("spare").alias("spare"))
             .filter(F.col("met") > F.col("spare")))
    chosen = nodes.join(first, "set_id").select(F.col("node").alias("doc_id"), F.col("set_id").alias("chosen_id"), "parity").checkpoint()

    tokens = (_extract(docs.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi"), shingle, "doc_id bigint, set_id bigint, n int, token bigint", _all_tokens))
    counted = tokens.withColumn("df", F.count("*").over(by_token).cast("int")).withColumn("elsewhere", elsewhere).filter("elsewhere")
    prefix = _prefix(F.col("n"), percent)
    sets = (counted.groupBy(F.col("doc_id").alias("node"), "set_id", "n").agg(F.collect_set(F.struct("df", "token")).alias("shared"))
            .join(chosen, (F.col("node") == F.col("doc_id")) & (F.col("set_id") == F.col("chosen_id"))).drop("doc_id", "chosen_id")
            .withColumn("own", F.col("n") - F.size("shared")).withColumn("prefix", (prefix - F.col("own")).cast("int")).filter("prefix > 0")
            .withColumn("second", _ordered(2)).checkpoint())
    buckets = sets.select("node", "n", "own", "parity", F.explode(_ordered(1)).alias("token")).checkpoint()

    leader = buckets.groupBy("token").agg(F.min_by("node", F.struct(F.col("own") / F.col("n"), "node")).alias("b"), F.count("*").alias("size")).filter("size > 1")
    to_leader = buckets.join(leader, "token").filter("node <> b").select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
    links = _verified(to_leader, sets, percent).checkpoint()
    known = smallest_reachable(links)

    placed = (buckets.join(known, "node", "left").withColumn("component", F.coalesce("component", "node")))
    large, small = (placed.select("token", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "n", "own", "component", "parity")]) for s in "ab")
    most = F.least(F.col("n_a") - F.col("own_a"), F.col("n_b") - F.col("own_b"))
    differing = sum(F.bit_count(F.get("parity_a", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(4))
    across = (large.join(small, "token").filter(
        (F.col("component_a") != F.col("component_b"))
        & ((F.col("n_a") > F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("node_a") > F.col("node_b"))))
        & ((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")))
        & ((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b"))))
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    more = _verified(across, sets, percent)

    # Copies of a set never enter the search for components; they take over what their set finds.
    named = F.when(F.col("doc_id").isNotNull(), F.col("set_id"))
    found = described.select("doc_id", "n_shingles", named.alias("set_id")).join(nodes.select("set_id", "n_shingles", "node"), ["set_id", "n_shingles"], "left").checkpoint()
    components = smallest_reachable(links.union(more).union(_same_id(found)))
    return (found.join(components, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")))


def _same_id(found: DataFrame) -> DataFrame:
    """Links (a, b) between the sets of texts that share one id."""
    several = (found.filter("node is not null").groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("most"))
               .filter("a < most").select("doc_id", "a"))
    return found.join(several, "doc_id").filter("node > a").select("a", F.col("node").alias("b"))
