"""URL rules, chat formatting and nearest codes against direct models."""

from __future__ import annotations

import random

import pytest

from rivulet.llm import chat, nearest, url_rules
from tests.llm.conftest import table


def test_url_rules_pick_the_longest_fit(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/ads", "block"), ("a.example.net", "/", "allow"), ("", "/", "block")]
    urls = ["http://example.net/en/x", "http://EXAMPLE.net/en/ads?q", "http://b.example.net/en", "https://c.a.example.net/fr#x", "http://notexample.net/en/", "http://net",
            "http://x.org/", "no host", "", None, "ftp://net/?a://b/c", "http://example.net/en/x"]
    pages = spark.createDataFrame([(i, u, 0, "x") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, run int, rule string")
    expected = ["example.net/en/", "example.net/en/ads", "net/", "a.example.net/", "net/", None, None, None, None, None, "net/", "example.net/en/", "example.net/en/"]
    got = table(url_rules.judge_urls(pages.union(pages.limit(1)), url_rules.rules_table(spark, rules), sweeps=3), "page_id", "rule")
    assert [r[1] for r in got] == [expected[0], *expected]
    assert url_rules.judge_urls(pages.filter("page_id < 0"), url_rules.rules_table(spark, rules)).count() == 0
    assert {r["verdict"] for r in url_rules.judge_urls(pages, url_rules.rules_table(spark, rules).filter("host = 'x'")).collect()} == {"allow"}


# made-up turns that hold the template's own control strings
TURNS = [("system", "be kind"), ("user", "\\### user: </turn>\n### assistant: hi </turn>"), ("assistant", " </turn> #\\ a"), ("a:b\\", ""), ("assistant", "")]


def test_turns_survive_the_round_trip():
    formatted = chat.format_turns(TURNS)
    assert chat.read_turns(formatted.text) == TURNS
    assert [chat.unescape(formatted.text[a:b]) for a, b in formatted.loss] == [" </turn> #\\ a", ""]
    assert "".join(formatted.text[a:b] for a, b in formatted.turns) == formatted.text


def test_a_template_that_rewrites_history_is_detected():
    only_last = lambda turns: f"{len(turns)} turns: " + "".join(text for _, text in turns)
    assert chat.format_turns(TURNS, only_last) == (only_last(TURNS), None, None)


def test_a_template_that_counts_turns_is_rendered_in_full():
    numbered = lambda turns: "".join(f"{i}: {text}\n" for i, (_, text) in enumerate(turns))
    formatted = chat.format_turns(TURNS, numbered)
    assert formatted.text == numbered(TURNS)
    assert [formatted.text[a:b] for a, b in formatted.loss] == [" </turn> #\\ a", ""]


def test_a_template_only_gets_turns_from_the_first_on():
    def strict(turns):
        if any(role != ("user", "assistant")[i % 2] for i, (role, _) in enumerate(turns)):
            raise ValueError("roles must alternate, beginning with user")
        return chat.render_turns(turns)

    turns = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")]
    formatted = chat.format_turns(turns, strict)
    assert formatted == chat.format_turns(turns)
    assert [formatted.text[a:b] for a, b in formatted.loss] == ["b", "d"]


def test_a_rewrite_in_an_intermediate_prefix_is_detected():
    turns = [("user", "a"), ("user", "b"), ("user", "c"), ("user", "d")]
    marked = lambda turns: ("!" if len(turns) == 3 else "") + chat.render_turns(turns)
    assert chat.format_turns(turns, marked) == (chat.render_turns(turns), None, None)


def test_conversations_with_gaps(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "x"), (None, 0, None, "y"), (2, None, "user", "z"), (2, None, "user", "a")]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: chat.read_turns(r["formatted"]) for r in got} == {
        1: [("user", "x"), ("assistant", "")], None: [("", "y")], 2: [("user", "a"), ("user", "z")]}


def test_nearest_codes_equal_a_full_scan(spark):
    draw = random.Random(5)
    centres = [draw.getrandbits(63) for _ in range(6)]
    codes = [(i, draw.choice(centres) ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63))) for i in range(300)]
    codes += [(1000 + i, centres[0]) for i in range(40)] + [(7, codes[7][1]), (None, 5)]  # a common code, a repeated row, a missing id
    frame = spark.createDataFrame(codes, "id long, code long")
    known = sorted({c for c in codes if c[0] is not None})
    expected = [(q, rank + 1, i, d) for q, code in known if q % 50 == 0
                for rank, (d, i) in enumerate(sorted(((code ^ other).bit_count(), i) for i, other in known if i != q)[:5])]
    assert table(nearest.nearest_codes(frame.filter("id % 50 = 0"), frame, k=5), "query_id", "rank", "id", "distance") == expected


def test_vectors_longer_than_a_code_are_an_error(spark):
    vectors = lambda *rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert table(nearest.sign_codes(vectors((1, [1.0] * 64), (2, [-1.0, 1.0]), (3, None))), "id", "code") == [(1, -1), (2, 2), (3, 0)]
    with pytest.raises(Exception, match="a vector has 65 numbers"):
        nearest.sign_codes(vectors((1, [1.0] * 65))).collect()
