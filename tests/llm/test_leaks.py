"""Leaked benchmark items against a search for every window at every place."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rivulet.llm import jobs, leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_leaks(docs: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    """(doc_id, n_words, n_hit, items) for every document."""
    owners: dict[tuple, set] = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            owners.setdefault(tuple(words[i: i + window]), set()).add(item)
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in owners}:
            for i in range(len(words) - size + 1):
                if tuple(words[i: i + size]) in owners:
                    hit.update(range(i, i + size))
                    found |= owners[tuple(words[i: i + size])]
        out.append((doc_id, len(words), len(hit), sorted(found - {None})))
    return as_sorted(out)


def as_sorted(rows):
    return sorted(rows, key=lambda r: [(v is not None, v) for v in r])


def leaked(df):
    return as_sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in df.collect())


@pytest.mark.parametrize("window, sent", [(1, 0), (2, leaks.SENT_BYTES), (5, 0), (5, leaks.SENT_BYTES)])
def test_every_window_is_found(spark, documents, monkeypatch, window, sent):
    monkeypatch.setattr(leaks, "SENT_BYTES", sent)
    chance = random.Random(window)
    some = lambda n: chance.choice([" ", ", "]).join(chance.choices(["a", "B", "b", "é", "É", "9", "日本", "the"], k=n))
    items = [(i, some(chance.randrange(1, 12))) for i in range(8)] + [(50, None), (51, "..."), (52, "one"), (53, "Two words"), (None, "an unnamed item of words"), (54, "One"), (0, "under id nought again")]
    docs = [(i, some(chance.randrange(0, 40))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "one"), (103, "ONE two words one"), (104, "an unnamed item of words"), (105, items[0][1] + " " + items[1][1]), (None, "one"), (None, None)]
    docs += [(106, "one two"), (106, "one two"), (106, "under id nought again"), (107, "filler " * 300_000 + "two words")]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert leaked(leaks.find_leaks(documents(docs).repartition(3), table, window)) == expected_leaks(docs, items, window)


def test_nothing_to_find_or_to_search(spark, documents):
    items = spark.createDataFrame([(1, "..."), (2, None)], "item_id long, text string")
    docs = documents([(1, "one two"), (2, None)])
    assert leaked(leaks.find_leaks(docs, items)) == [(1, 2, 0, []), (2, 0, 0, [])]
    assert leaked(leaks.find_leaks(docs, items.filter("item_id = 0"))) == [(1, 2, 0, []), (2, 0, 0, [])]
    assert leaks.find_leaks(docs.filter("doc_id = 0"), items).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaks_of_given_documents(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    expected = expected_leaks(read("documents", "doc_id"), read("benchmark", "item_id"), 10)
    digest = lambda items: hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
    got = as_sorted(tuple(r) for r in jobs.leaked_benchmark_items(spark, folder).collect())
    assert got == as_sorted((i, n, hit, len(items), digest(items), hit > 0) for i, n, hit, items in expected)
    assert any(r[5] for r in got)
