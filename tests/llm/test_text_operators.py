"""Operators on whole texts against row-by-row models, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rivulet.llm import bpe, language, mixing, near_copies, quality, repeated_spans
from rivulet.llm.jobs import word_tokenizer
from rivulet.llm.words import Words, sequence_hashes
from tests.llm.conftest import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def odd_texts() -> list[tuple[int | None, str | None]]:
    base, other = prose(1, 300), prose(2, 300)
    passage = prose(3, 60)
    edited = base[:]
    edited[150] = "changed"
    rows = [(1, " ".join(base)), (2, " ".join(edited)), (3, "\n".join(base)), (4, " ".join(other)), (5, " ".join(prose(5, 90) + passage)),
            (6, " ".join(passage + prose(6, 90))), (7, None), (8, ""), (9, " \t\n"), (10, "one two three"), (11, "one two three"), (12, "go on " * 900),
            (13, "go on " * 40), (None, " ".join(base)), (4, " ".join(base[100:200])), (1, " ".join(base)), (14, "é\u00a0ü\x1cx 中文 Ünïcode words here")]
    return rows


def test_words_match_the_pattern():
    texts = [t for _, t in odd_texts()]
    words = Words(pa.array(texts))
    assert words.counts().tolist() == [len(WORD.findall(t or "")) for t in texts]
    alone = Words(pa.array(["two"])).hashes()[0]
    assert words.hashes()[words.first[9] + 1] == alone
    assert len(sequence_hashes(words.hashes()[:2], 3)) == 0


def test_repeated_passages_follow_their_definition(documents):
    rows, window = odd_texts(), 13
    starts: dict[tuple, int] = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        for j in range(len(words) - window + 1 if i is not None else 0):
            run = tuple(words[j: j + window])
            starts[run] = min(starts.get(run, i), i)
    expected = []
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for j in range(len(words) - window + 1 if i is not None else 0):
            if starts[tuple(words[j: j + window])] < i:
                gone[j: j + window] = [True] * window
        expected.append((i, " ".join(w for w, g in zip(words, gone) if not g), sum(gone)))
    got = [(r["doc_id"], " ".join(WORD.findall(r["kept"] or "")), r["n_removed"]) for r in repeated_spans.cut_repeats(documents(rows), window).collect()]
    assert Counter(got) == Counter(expected)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_equal_the_closure_of_all_links(documents, percent):
    draw = random.Random(percent)
    rows = odd_texts()
    base = prose(9, 120)
    for i in range(20, 60):  # a group of copies with more and more edits
        words = base[:]
        for _ in range((i - 20) // 4):
            words[draw.randrange(len(words))] = f"w{draw.randrange(9)}"
        rows.append((i, " ".join(words[: 120 - draw.randrange(6)])))
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[j: j + 5]) for j in range(max(1, len(words) - 4))} if words else set())
    label = {i: i for i, _ in rows}
    for _ in rows:
        for (i, _), a in zip(rows, sets):
            for (j, _), b in zip(rows, sets):
                if None not in (i, j) and a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = table(near_copies.near_copies(documents(rows), 5, percent), "doc_id", "n_shingles", "component_id")
    assert Counter(got) == Counter((i, len(s), label[i]) for (i, _), s in zip(rows, sets))


def test_quality_rejects_what_lies_apart(documents):
    rows = [(i, " ".join(prose(i, 80))) for i in range(120)] + [(200, " ".join(w + "####$$$$" for w in prose(7, 80))), (201, None), (202, "go on and " * 30)]
    got = {r["doc_id"]: r for r in quality.judge_quality(documents(rows, lang="en", source="web")).collect()}
    assert all(got[i]["kept"] for i in range(120))
    assert not got[200]["kept"] and not got[200]["base_failed"]
    assert got[201]["base_failed"] and got[201]["n_words"] == 0
    assert got[202]["n_repeat_words"] == 90 and not got[202]["kept"]


def test_short_texts_full_of_symbols_go_and_clean_ones_stay(documents):
    clean = [(i, " ".join(prose(i, 12 + i % 90))) for i in range(150)]
    menus = [(200 + n, " | ".join(" ".join(prose(n + k, 2)) for k in range(n))) for n in (6, 8, 12, 30)]
    one_symbol = [(300 + n, " ".join([*prose(n, n), "x&y"])) for n in (12, 20, 60)]
    got = {r["doc_id"]: r for r in quality.judge_quality(documents(clean + menus + one_symbol, lang="en", source="web")).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert {i for i, r in got.items() if not r["kept"]} == {i for i, _ in menus}


def test_tokens_equal_the_library(documents):
    rows = odd_texts() + [(30, "Don't <|endoftext|> STOP ΟΔΟΣ 12½"), (31, "a" * 700 + " " + "xyz" * 500)]
    library = Tokenizer.from_file(word_tokenizer())
    encoded = bpe.encode_texts(documents(rows), word_tokenizer(), keep=("doc_id", "text"))
    for row in bpe.decode_tokens(encoded, word_tokenizer(), keep=("text", "token_ids")).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_cut_like_the_library():
    library = Tokenizer.from_file(word_tokenizer())
    with open(word_tokenizer(), encoding="utf-8") as file:
        tokenizer = bpe.WordTokenizer(file.read())
    for point in [*range(1, 0xD800), *range(0xE000, 0x20000), *range(0x2A000, 0x33500, 7), *range(0x3D000, 0x110000, 997)]:
        text = f"a{chr(point)}b{chr(point) * 2}1"
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, hex(point)


def test_list_and_heap_merge_alike():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = bpe.WordTokenizer(file.read())
    for word in [*prose(4, 200), "the" * 50, "aaaaaaaaaaaaa"]:
        ids = [tokenizer.inner[b] for b in word.encode()]
        assert tokenizer._with_list(ids[:]) == tokenizer._with_heap(ids[:])


def test_mixed_languages_are_both_found(spark, documents):
    first, second = ("ka ne ri ", "zu wo gly ")
    learned = spark.createDataFrame([("a", first * 60), ("b", second * 60)] * 5, "lang string, text string")
    model = language.learn_languages(learned)
    rows = [(1, first * 40), (2, second * 40), (3, first * 60 + second * 30), (4, "123 !"), (5, None), (6, "ka")]
    got = {r["doc_id"]: r for r in language.identify_languages(documents(rows), model).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 7)] == ["a", "b", "a", "und", "und", "a"]
    assert set(got[1]["languages"]) == {"a"}
    assert got[3]["languages"]["b"] == pytest.approx(1 / 3, abs=0.05)


def test_poisson_mix_reaches_its_weights(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id % 10 < 7, 'big', if(id % 10 < 9, 'small', null)) as source", "0 as copy")
    mixed = mixing.mix_sources(docs, {"big": 0.2, "small": 0.6, "absent": 0.5}, other_weight=0.2)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in (("big", 0.2), ("small", 0.6), (None, 0.2)):
        assert counts[source] / 20000 == pytest.approx(share, abs=0.015)
    assert mixed.columns == docs.columns
    assert [r["doc_id"] for r in mixed.limit(50).collect()] != sorted(r["doc_id"] for r in mixed.limit(50).collect())
    copies = Counter(r["count"] for r in mixed.filter("source = 'small'").groupBy("doc_id").count().collect())
    assert copies[3] / 4000 == pytest.approx(0.2240, abs=0.03)  # Poisson with mean 3
