"""Merkle manifests against a tree that is built whole, in one go."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from rivulet.llm import jobs, manifest
from tests.llm.conftest import DOCUMENTS

COLUMNS = ("leaf", "subroot", "root", "proof_sha256", "folded_root")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def whole_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf the (left, right) siblings on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i // 16 * 16
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1: first + 16])))
        nodes, at = [sha("".join(nodes[i: i + 16])) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def expected_proofs(rows: list[tuple]) -> list[tuple]:
    """(doc_id, source, *COLUMNS) for rows of (doc_id, source, leaf, found)."""
    trees: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: whole_tree([r[2] for r in trees[s]]) for s in names}
    root, upper = whole_tree([built[s][0] for s in names])
    out = []
    for name, above in zip(names, upper):
        for (doc_id, source, leaf, found), path in zip(trees[name], built[name][1]):
            for left, right in path + above:
                found = sha(left + found + right)
            out.append((doc_id, source, leaf, built[name][0], root, sha("".join(a + b for a, b in path + above)), found))
    return out


def as_sorted(rows):
    return sorted(rows, key=lambda r: [(v is not None, v) for v in r])


def test_proofs_equal_those_of_a_whole_tree(spark):
    rows = [(i, "big") for i in range(4200)] + [(i, f"é{i % 17}") for i in range(50)] + [(7, None), (None, None), (3, "one"), (5, ""), (9, "again"), (9, "again"), (9, "again")]
    rows = [(i, s, sha(f"{i} {s}"), sha(f"{i} {s}" + ("!" if (i or 0) % 5 == 3 else ""))) for i, s in rows]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, found string").withColumn("pos", F.lit("x")).repartition(5)
    got = manifest.seal(table).collect()
    assert as_sorted((r["doc_id"], r["source"], *[r[c] for c in COLUMNS]) for r in got) == as_sorted(expected_proofs(rows))
    for r in got:
        changed = (r["doc_id"] or 0) % 5 == 3
        assert (r["folded_root"] != r["root"]) == changed == (r["copied"] is not None)
        assert not changed or r["copied"][-1] == r["folded_root"]


def test_a_single_row_is_its_own_root(spark):
    one = spark.createDataFrame([(1, "a", "x" * 64, "y" * 64)], "doc_id long, source string, leaf string, found string")
    row = manifest.seal(one).first()
    assert (row["subroot"], row["root"], row["proof_sha256"], row["folded_root"], row["copied"]) == ("x" * 64, "x" * 64, sha(""), "y" * 64, [])
    assert manifest.seal(one.filter("doc_id = 2")).count() == 0


def test_row_digests_tell_nulls_from_empty_texts(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, "", "-"), (None, None, None)], "a long, b string, c string")
    assert [r[0] for r in rows.select(manifest.row_digest("a", "b", "c")).collect()] == [sha("1:12:é-"), sha("1:10:1:-"), sha("---")]


def test_documents_that_lost_their_capitals_fail(spark, tmp_path):
    texts = [(i, t) for i, t in enumerate(["Aé" * 3, "no capitals", None, "", "B", "X y " * 500_000, *["Copy"] * 20])]
    docs = spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in texts], DOCUMENTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in jobs.document_manifest(spark, str(tmp_path)).collect()}
    tampered = {r["doc_id"] for r in docs.filter("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0").collect()}
    assert tampered and len(got) == len(texts)
    for i, text in texts:
        size = "-" if text is None else f"{len(str(len(text)))}:{len(text)}"
        body = "-" if text is None else f"{len(text.encode())}:{text}"
        assert got[i]["leaf"] == sha(f"{len(str(i))}:{i}1:s2:en{size}{body}")
        assert got[i]["verified"] == (i not in tampered or text is None or text == text.lower())
