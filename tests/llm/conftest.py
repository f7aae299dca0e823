from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with columns that operators use inside."""
    def build(rows, **columns):
        data = [(i, text, columns.get("lang"), columns.get("source"), None, "x", 1) for i, text in rows]
        return spark.createDataFrame(data, DOCUMENTS + ", token string, row int")
    return build


def table(df, *columns):
    """Rows as sorted tuples, nulls first."""
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=lambda r: [(v is not None, v) for v in r])
