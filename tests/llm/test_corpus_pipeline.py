"""Every stage of the corpus pipeline on small made-up documents with gaps, repeats and clashing columns."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline as pipeline
from tests.llm.test_text_operators import prose

#: Names that the operators use inside stand beside the columns of documents.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept string, n_words int, lang_pred string, score double, "
          "`row` int, `whole` int, component_id long, copy int, `a b.c` int")
STAGES = dict(pipeline.STAGES)


def row(i, text, lang="en", source="web"):
    return (i, text, lang, source, len(text or ""), "k", 1, "l", 0.5, 2, 3, 4, 5, 6)


@pytest.fixture()
def docs(spark):
    def build(*rows):
        return spark.createDataFrame([row(*r) for r in rows], SCHEMA)
    return build


def texts(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_stages_keep_the_columns_of_documents(spark, docs):
    text = " ".join(prose(1, 70))
    given = docs((1, text), (2, None, None, None), (3, ""), (None, " ".join(prose(2, 70)), None, None), (1, text))
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, given, "")
        assert [f.dataType for f in out.schema] == [f.dataType for f in given.schema], name
        assert out.columns == given.columns, name
        assert {tuple(r)[5:] for r in out.collect()} <= {row(1, "")[5:]}, name
        assert stage(spark, given.filter("doc_id < 0"), "").count() == 0, name
    assert STAGES["tokens"](spark, given, "").count() == 5
    assert STAGES["tokens"](spark, given.filter("doc_id < 0"), "").count() == 0


def test_documents_without_a_language_go(spark, docs):
    given = docs((1, "ka ne ri " * 30, "a"), (2, "zu wo gly " * 30, "b"), (3, "ka ne ri " * 9, None), (4, None), (5, "12 !"), (None, "zu wo gly " * 9, None))
    out = STAGES["language ID"](spark, given, "")
    assert {(r["doc_id"], r["lang"]) for r in out.collect()} == {(1, "a"), (2, "b"), (3, "a"), (None, "b")}


def test_one_document_of_each_group_stays(spark, docs):
    base, other = prose(3, 200), " ".join(prose(4, 200))
    near = " ".join([*base[:100], "changed", *base[101:]])
    given = docs((5, " ".join(base)), (2, near), (7, near), (2, near), (3, other), (None, other), (8, None), (9, None), (10, ""))
    expected = [(2, near), (3, other), (None, other), (8, None), (9, None), (10, "")]
    assert texts(STAGES["near copies"](spark, given, "")) == Counter(expected)


def test_different_texts_under_one_id_are_judged_apart(spark, docs):
    base, other, third = prose(3, 200), prose(4, 200), " ".join(prose(7, 200))
    near = lambda words: " ".join([*words[:100], "changed", *words[101:]])
    given = docs((1, " ".join(base)), (2, near(base)), (2, third), (3, " ".join(other)), (4, near(other)), (4, near(base)), (None, third))
    expected = [(1, " ".join(base)), (2, third), (3, " ".join(other)), (None, third)]
    assert texts(STAGES["near copies"](spark, given, "")) == Counter(expected)


def test_later_copies_of_a_passage_are_cut(spark, docs):
    passage, own = " ".join(prose(5, 60)), " ".join(prose(6, 20))
    given = docs((1, passage), (2, f"{own} {passage}"), (3, passage), (4, None), (5, ""))
    out = STAGES["repeated passages"](spark, given, "").collect()
    assert {(r["doc_id"], (r["text"] or "").strip(), r["n_chars"]) for r in out} == {
        (1, passage, len(passage)), (2, own, len(own) + 1), (4, "", None), (5, "", 0)}


def test_a_large_source_does_not_crowd_out_the_others(spark, docs):
    sizes = {"src0": 1500, "large": 3600, "small": 400, None: 900}
    rows = [(i, f"text {i}", "en", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    counts = Counter(r["source"] for r in STAGES["source mix"](spark, docs(*rows), "").select("source").collect())
    # 10 percent for src0; the others share the rest as 60 : 20 : 30, the roots of their sizes
    for source, share in (("src0", 0.1), ("large", 0.9 * 6 / 11), ("small", 0.9 * 2 / 11), (None, 0.9 * 3 / 11)):
        assert counts[source] / len(rows) == pytest.approx(share, abs=0.04)


def test_the_last_stage_decodes_what_it_encodes(spark, docs):
    (out,) = STAGES["tokens"](spark, docs((1, "some plain words")), "").collect()
    assert out["decoded"].replace("</w>", "").split() == ["some", "plain", "words"]
    assert len(out["token_ids"]) % 4 == 0
