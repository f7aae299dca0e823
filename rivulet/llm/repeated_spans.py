"""Repeated spans: passages of many words that an earlier document holds too.

The corpus is read as a De Bruijn graph whose edges are runs of ``window`` words. To keep it
small, consecutive edges travel as one path. Every edge picks an anchor, the word triple with
the lowest hash inside it; neighbours that pick the same triple form a path, and the same
words always give the same anchor. After one shuffle by anchor:

* an anchor in a single document means that none of its edges repeat;
* documents that hold the same path share all its edges, which need no closer look;
* where different paths meet at an anchor, the graph branches, and only there paths are
  opened into single edges.

What repeats is joined back to its documents by source coordinates, where neighbouring
paths become long spans again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rivulet.llm.words import Words, mix, sequence_hashes, text_slices

ANCHOR_WORDS = 3
#: Triples of fewer bytes are mostly common words; they anchor an edge only if it has no other.
SHORT_ANCHOR = 13
#: Bytes of an edge's hash that are compared among the edges of one anchor.
EDGE_BYTES = 6


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _tags(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A small number per text that tells apart texts filed under one id."""
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(words.first[:-1], words.counts()).astype(np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + place), out=total[1:])
    return (mix(total[words.first[1:]] - total[words.first[:-1]]) >> np.uint64(49)).astype(np.int16)


def _paths(words: Words, window: int) -> dict[str, np.ndarray | pa.Array]:
    """Text, first edge, anchor and identity of every path, and its edges' hashes in a row."""
    hashes = words.hashes()
    edges = sequence_hashes(hashes, window)
    owner = words.text_of_word()
    whole = np.flatnonzero(owner[: len(edges)] == owner[window - 1:]) if len(edges) else np.zeros(0, np.int64)
    if not len(whole):
        return {}
    triples = sequence_hashes(hashes, ANCHOR_WORDS)
    size = words.ends - words.starts
    short = sum(size[i: len(triples) + i] for i in range(ANCHOR_WORDS)) < SHORT_ANCHOR
    bits = np.uint64(int(len(triples)).bit_length())
    rank = (triples >> np.uint64(1)) | (short.astype(np.uint64) << np.uint64(63))
    keyed = (rank >> bits << bits) | np.arange(len(triples), dtype=np.uint64)
    anchor = (_lowest(keyed, window - ANCHOR_WORDS + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[whole]
    heads = np.flatnonzero(np.diff(anchor, prepend=-1))
    lengths = np.diff(np.append(heads, len(whole)))
    first, last = whole[heads], whole[heads + lengths - 1]
    offset = (anchor - whole).astype(np.uint64)
    placed = mix(edges[whole] + offset).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :EDGE_BYTES]
    bounds = np.append(heads, len(whole)).astype(np.int32) * EDGE_BYTES
    return {"text": owner[first], "start": first - words.first[owner[first]], "anchor": triples[anchor[heads]] >> np.uint64(16),
            "path": mix(mix(edges[first]) + edges[last] + lengths.astype(np.uint64)),
            "edges": pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(bounds), pa.py_buffer(placed.tobytes())])}


def _merged(found: dict[str, np.ndarray | pa.Array]) -> tuple[np.ndarray, pa.Array]:
    """One row for equal paths of a text: the rows to keep, and where else each begins.

    A text that goes round in a few words would otherwise send one anchor a row per word.
    """
    key = mix(found["path"] + found["text"].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    group = np.append(True, np.diff(key[order]) != 0)
    again = np.diff(np.append(np.flatnonzero(group), len(order))) - 1
    offsets = np.append(0, np.cumsum(again)).astype(np.int32)
    more = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found["start"][order[~group]].astype(np.int32)), mask=pa.array(again == 0))
    in_place = np.argsort(order[group])  # rows of one text stay together, which packs well
    return order[group][in_place], more.take(pa.array(in_place))


def repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id`` and ``spans``: word ranges (tag, start, edges) that an earlier document holds.

    ``docs`` has doc_id and text. A span of n edges covers n + ``window`` - 1 words.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = Words(part.column(1))
                if found := _paths(words, window):
                    tags, ids = _tags(words, words.hashes()), np.asarray(part.column(0))
                    rows, more = _merged(found)
                    text = found["text"][rows]
                    yield pa.record_batch([
                        pa.array(ids[text]), pa.array(tags[text]), pa.array(found["start"][rows].astype(np.int32)), more,
                        pa.array(found["anchor"][rows].view(np.int64)), found["edges"].take(pa.array(rows))],
                        ["doc_id", "tag", "start", "more", "anchor", "edges"])

    paths = docs.filter("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(
        extract, "doc_id bigint, tag smallint, start int, more array<int>, anchor bigint, edges binary")
    everywhere = (W.unboundedPreceding, W.unboundedFollowing)
    at_anchor = W.partitionBy("anchor").orderBy("edges").rowsBetween(*everywhere)
    on_path = W.partitionBy("anchor", "edges").rowsBetween(*everywhere)
    shared = (paths.withColumn("earliest", F.min("doc_id").over(at_anchor)).withColumn("latest", F.max("doc_id").over(at_anchor))
              .filter(F.col("earliest") < F.col("latest"))
              .withColumn("branches", F.first("edges").over(at_anchor) != F.last("edges").over(at_anchor))
              .withColumn("holder", F.min("doc_id").over(on_path)))
    row = lambda start, length, edge: F.struct(start.alias("at"), length.alias("length"), edge.alias("edge"))
    size = (F.octet_length("edges") / EDGE_BYTES).cast("int")
    edge = lambda i: F.substr("edges", EDGE_BYTES * i + 1, F.lit(EDGE_BYTES))
    starts = F.concat(F.array("start"), F.coalesce("more", F.array().cast("array<int>")))
    whole = F.transform(starts, lambda s: row(s, size, F.lit(None).cast("binary")))
    opened = F.flatten(F.transform(starts, lambda s: F.transform(F.sequence(F.lit(0), size - 1), lambda i: row(s + i, F.lit(1), edge(i)))))
    pieces = F.when(F.col("doc_id") > F.col("holder"), whole).when(F.col("branches"), opened)
    single = shared.select("doc_id", "tag", "anchor", F.inline(pieces))
    first = F.min("doc_id").over(W.partitionBy("anchor", "edge"))
    return (single.withColumn("first", first).filter(F.col("edge").isNull() | (F.col("doc_id") > F.col("first")))
            .groupBy("doc_id").agg(F.collect_list(F.struct("tag", F.col("at").alias("start"), F.col("length").alias("edges"))).alias("spans")))


def cut_repeats(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``keep`` columns, ``kept``, ``n_words`` and ``n_removed`` for every row.

    ``kept`` is the text without each word that lies in a run of ``window`` words which also
    begins in a document with a smaller id. Words are compared unchanged, over the texts as
    given. White space after a removed word goes with it. A null text stays null and counts
    no words. Rows without an id are neither cut nor a reason to cut; of rows that repeat an
    id, none cuts another.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.struct(F.lit(0).alias("_"), *keep).alias("row"))
    spans = repeated_spans(rows, window).withColumnRenamed("doc_id", "span_id")
    joined = rows.join(spans, F.col("doc_id") == F.col("span_id"), "left").select(
        "text", "doc_id", "row", F.col("spans.tag").alias("tags"), F.col("spans.start").alias("starts"), F.col("spans.edges").alias("edges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = Words(part.column(0))
                texts, removed = part.column(0).to_pylist(), np.zeros(part.num_rows, np.int64)
                listed = np.flatnonzero(np.asarray(part.column(3).is_valid()))
                tags = _tags(words, words.hashes()) if len(listed) else None
                for i in listed.tolist():
                    own = np.asarray(part.column(3)[i].values) == tags[i]
                    start, edges = (np.asarray(part.column(c)[i].values)[own] for c in (4, 5))
                    a, b = words.first[i], words.first[i + 1]
                    depth = np.bincount(start, minlength=b - a + 1) - np.bincount(start + edges + window - 1, minlength=b - a + 1)
                    gone = np.cumsum(depth[:-1]) > 0
                    removed[i] = gone.sum()
                    texts[i] = _without(words, i, gone)
                yield pa.record_batch([part.column(1), part.column(2), pa.array(texts, pa.string()), pa.array(words.counts().astype(np.int64)), pa.array(removed)],
                                      ["doc_id", "row", "kept", "n_words", "n_removed"])

    schema = f"doc_id bigint, row {rows.schema['row'].dataType.simpleString()}, kept string, n_words bigint, n_removed bigint"
    return joined.mapInArrow(cut, schema).select("doc_id", *[F.col(f"row.{c}") for c in keep], "kept", "n_words", "n_removed")


def _without(words: Words, i: int, gone: np.ndarray) -> str:
    """Text ``i`` without the words marked in ``gone``."""
    low, high = words.offsets[i], words.offsets[i + 1]
    bounds = np.concatenate([[low], words.starts[words.first[i] + 1: words.first[i + 1]], [high]])
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    return b"".join(words.data[bounds[a]: bounds[b]].tobytes() for a, b in edge.reshape(-1, 2)).decode()
