"""Benchmark decontamination: a prefix-filtered set join of item windows with documents.

An item leaks where a document repeats ``window`` of its words in a row. Every window is a set
of shingles, and containment asks for all of them, so one necessary shingle is enough to find
candidates. The join uses the rarest one:

1. the shingles of all windows are counted over the corpus, which orders them by rarity;
2. each window's rarest shingle meets the documents that hold it. The shingle's place in the
   window and in the text, and both lengths, say where the window would have to lie;
3. the words at that place are compared one by one.

Windows with a shingle that no document holds drop out after the first step.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import scratch_path

#: Words of a shingle, fewer only for items that are shorter.
SHINGLE = 3
#: Tables of item windows up to this size are sent to every executor; larger ones are shuffled.
SENT_BYTES = 1 << 25
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z as a-z; none for null."""
    ascii_only = F.octet_length(text) == F.length(text)  # there ``lower`` does the same and is faster
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.filter(F.split(F.coalesce(folded, F.lit("")), _GAPS), lambda w: w != "")


def _shingles(texts: DataFrame, size: int, *keep: str) -> DataFrame:
    """``keep``, ``at`` and ``shingle``, a hash of ``size`` words, for every place ``at`` in ``words``."""
    places = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size))
    return texts.withColumn("at", F.explode(places)).select(
        *keep, "at", F.xxhash64(F.lit(size), *[F.get("words", F.col("at") + i) for i in range(size)]).alias("shingle"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.union, parts)


def _written(table: DataFrame, label: str) -> DataFrame:
    """The table written to the shared folder, so that Spark plans the joins to come by its real size."""
    path = scratch_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item`` and ``window``, the words joined by spaces, for every run of ``window`` words; a shorter item is one window."""
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0))))
    return (items.withColumn("at", F.explode(starts))
            .select("item", F.array_join(F.slice("words", F.col("at") + 1, F.lit(window)), " ").alias("window")).distinct())


def _sendable(table: DataFrame, text: str | None = None) -> bool:
    """Whether the table, read back from files, is small enough for every executor."""
    row = F.lit(32) + (F.octet_length(text) if text else 0)
    return (table.agg(F.sum(row)).first()[0] or 0) <= SENT_BYTES


def _rarest_shingles(windows: DataFrame, held: DataFrame) -> DataFrame:
    """For each window that may occur: its rarest shingle and where in the window that stands."""
    asked, rows = windows.select("shingle").distinct(), F.count("*").alias("rows")
    if _sendable(windows):
        counts = held.join(F.broadcast(asked), "shingle").groupBy("shingle").agg(rows)
    else:  # added up before the shuffle, however often one shingle occurs
        counts = held.groupBy("shingle").agg(rows).join(asked, "shingle")
    rarest = F.min(F.struct(F.coalesce("rows", F.lit(0)).alias("rows"), "shingle", "at"))
    return (windows.join(counts, "shingle", "left").groupBy("window", "length").agg(rarest.alias("rarest")).filter("rarest.rows > 0")
            .select("window", "length", F.col("rarest.shingle").alias("shingle"), F.col("rarest.at").alias("offset")))


def _covered(spans: Column) -> Column:
    """How many places lie in at least one of the (start, length) spans."""
    def add(total: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        fresh = F.greatest(F.lit(0), end - F.greatest(total["end"], span["start"]))
        return F.struct(F.greatest(total["end"], end).alias("end"), (total["places"] + fresh).alias("places"))

    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).alias("places")), add, lambda total: total["places"].cast("long"))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` for every row of ``docs``.

    ``spans`` lists where item windows occur, as (start, length) in words, ``n_hit`` counts the
    words inside any of them, and ``items`` names the items in ascending order, each once. Null,
    empty and wordless texts have no words and match nothing. Rows that repeat an id are each
    judged by their own text. An item without an id marks words but is not named.
    """
    owners = _written(item_windows(items.select(F.col(item_id).alias("item"), words(item_text).alias("words")), window), "item-windows")
    split = owners.select("window").distinct().withColumn("words", F.split("window", " ")).withColumn("length", F.size("words"))
    parts = {size: _shingles(split.filter(F.least("length", F.lit(SHINGLE)) == size), size, "window", "length") for size in range(1, SHINGLE + 1)}
    in_windows = _written(_union([part.withColumn("size", F.lit(size)) for size, part in parts.items()]), "window-shingles")
    sizes = [r["size"] for r in in_windows.select("size").distinct().collect()]  # SHINGLE rows at most

    doc = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), doc.alias("doc"))
    listed = texts.select("doc", words("text").alias("words"))
    held = _union([_shingles(listed, size, "doc", F.size("words").alias("n_words")) for size in sizes or [SHINGLE]])
    prefixes = _written(_rarest_shingles(in_windows, held), "window-prefixes")

    start = F.col("at") - F.col("offset")
    candidates = (held.join(F.broadcast(prefixes) if _sendable(prefixes, "window") else prefixes, "shingle")
                  .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
                  .groupBy("doc").agg(F.collect_set(F.struct(start.alias("start"), "length", "window")).alias("candidates")))
    holds = lambda c: F.array_join(F.slice("words", c["start"] + 1, c["length"]), " ") == c["window"]
    judged = (texts.join(candidates, "doc", "left").select("doc_id", "doc", words("text").alias("words"), "candidates")
              .select("doc_id", "doc", F.size("words").cast("long").alias("n_words"), F.coalesce(F.filter("candidates", holds), F.array()).alias("found")).checkpoint())

    named = (judged.filter(F.size("found") > 0).select("doc", F.explode(F.array_distinct("found.window")).alias("window"))
             .join(owners, "window").groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items")))
    spans = F.transform("found", lambda c: F.struct(c["start"].alias("start"), c["length"].alias("length")))
    return (judged.join(named, "doc", "left")
            .select("doc_id", "n_words", _covered(spans).alias("n_hit"), F.array_sort(spans).alias("spans"), F.coalesce("items", F.array()).alias("items")))
