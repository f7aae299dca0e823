"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from rivulet.llm import jobs, ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """(item_id, rank, doc_id, score) with every document scored for every item."""
    counted = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    length = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c in counted:
            size = 100 - 25 + 25 * c.total() * n_docs // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * size))
                        for t in terms_of(text) if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def ranking(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


def test_ranking_equals_scoring_all_documents(spark, documents, monkeypatch):
    chance = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "é", "x1", "日本", "A"]
    some = lambda n: " ".join(chance.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, some(chance.randrange(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(70)] + [(5, "w1 W2"), (None, "w1 w2 w3"), (2000, None), (2001, ""), (2002, " ... "), (2003, "w7-" * 5000)]
    items = [(1, some(30)), (2, docs[3][1]), (3, None), (4, "unheard of"), (5, "w0 w0 w0 É"), (5, "x1,X1"), (6, "")]
    chance.shuffle(docs)
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = expected_ranking(docs, items, 20)
    assert ranking(ranked.best_documents(documents(docs).repartition(3), table)) == expected
    monkeypatch.setattr(ranked, "TERMS_AT_ONCE", 12)  # several passes
    assert ranking(ranked.best_documents(documents(docs), table)) == expected
    assert ranked.best_documents(documents(docs).filter("doc_id = -1"), table).count() == 0
    assert ranked.best_documents(documents(docs), table.filter("item_id = 3")).count() == 0


def test_search_leaves_most_documents_unscored():
    chance = np.random.default_rng(1)
    n, per_doc = 5000, 12
    owner = np.repeat(np.arange(n), per_doc)
    term = np.concatenate([chance.choice(400, per_doc, replace=False) for _ in range(n)])
    impact = chance.integers(1, 50, n * per_doc) ** 4
    index = ranked.Index(np.arange(n), owner, term, impact, 400)
    query = ranked.Query(0, 0, np.arange(5), np.ones(5, np.int64))
    best = ranked.Best(5)
    scored = ranked.search(index, query, best)
    totals = np.bincount(owner, np.where(term < 5, impact, 0), minlength=n).astype(np.int64)
    assert best.scores.tolist() == sorted(totals.tolist(), reverse=True)[:5]
    assert scored < np.count_nonzero(totals) / 2


def test_words_with_the_same_hash_are_told_apart():
    terms = ranked.Terms(["abc", "abd"])
    words = ranked.Words(ranked.pa.array(["ABC abx abd"]), fold_case=True, gaps=ranked.PUNCTUATION)
    right = words.hashes()
    words.hashes = lambda: np.array([right[0], right[0], right[2]])  # as if abx had the hash of abc
    found, which = terms.find(words)
    assert [(w, terms.terms[t]) for w, t in zip(found.tolist(), which.tolist())] == [(0, "abc"), (2, "abd")]


def test_documents_for_given_benchmark_items(spark, sf_dir):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{sf_dir}/{name}.parquet").select("doc_id" if name == "documents" else "item_id", "text").collect()]
    assert ranking(jobs.best_benchmark_documents(spark, sf_dir)) == expected_ranking(read("documents"), read("benchmark"), 20)
