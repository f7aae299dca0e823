"""Text-feed jobs equal their reference SQL, plus the tokenising rule on hand-made lines."""

import pytest

from rivulet.functions.text import space_tokens, code_points
from rivulet.plans import text, text_sql
from tests.conftest import assert_same_rows, duck

JOBS = ["tokenize_lines", "split_characters", "word_count", "top_words", "heavy_hitter_words"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_root, folder_name, job):
    folder = f"{data_root}/{folder_name}"
    got = getattr(text, job)(spark, folder)
    expected = duck(folder, getattr(text_sql, job.upper() + "_SQL"))
    assert_same_rows(got, expected, got.columns)


def test_space_tokens_follow_java_split(spark):
    lines = ["a b  ", "", "  ", " a  b", None, "x\ty\r", "é 👍🏽"]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [["a", "b"], [""], [], ["", "a", "", "b"], None, ["x\ty\r"], ["é", "👍🏽"]]


def test_code_points_keep_supplementary_characters_whole(spark):
    lines = ["a👍🏽é́", "", None, "aa"]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r[0] for r in df.select(code_points("v")).collect()]
    assert got == [["a", "👍", "🏽", "é", "́"], [], [], ["a", "a"]]
    assert "".join(got[0]) == lines[0]
