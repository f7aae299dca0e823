"""Exact top-k search over binary codes by multi-index hashing.

A code is cut into segments. If two codes differ in at most ``segments * (r + 1) - 1`` bits,
one of their segments differs in at most ``r``. The search looks up all segment values within
radius 0, then 1, and so on, checks the whole code of what it finds, and lets a query go as
soon as its k-th distance is within what the radius covers.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
#: A query's hits are ranked in this many parts before the best of each are put together.
PARTS = 16


def sign_codes(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``code``: one bit for each of up to 64 numbers that is above zero.

    Null vectors and numbers give zero bits; missing numbers too. A longer vector is an error,
    since a code of its first numbers would find the wrong neighbours.
    """
    bit = lambda i: F.when(F.get(F.col(vector), F.lit(i)) > 0, F.lit(1 << i if i < BITS - 1 else -(1 << i))).otherwise(F.lit(0))
    code = bit(0)
    for i in range(1, BITS):
        code = code.bitwiseOR(bit(i))
    too_long = F.raise_error(F.format_string(f"a vector has %d numbers; codes hold {BITS}", F.size(vector))).cast("long")
    return vectors.select(F.col(vector_id).cast("long").alias("id"), F.when(F.size(vector) > BITS, too_long).otherwise(code.cast("long")).alias("code"))


def _segments(code: Column, count: int) -> list[tuple[Column, int]]:
    """Value and width of each segment."""
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(F.shiftrightunsigned(code, a).bitwiseAND(F.lit((1 << (b - a)) - 1)), b - a) for a, b in zip(cuts, cuts[1:])]


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, id, distance``: the k nearest codes of every query, without itself.

    Both inputs have ``id`` and ``code``. Equal distances are ranked by id. Fewer than k
    rows come back only if there are fewer other ids. Repeated ids with one code count once;
    rows without an id are left out. Queries with equal codes are searched once, and an
    indexed code keeps its k + 1 smallest ids, which are all that any ranking can use.
    """
    codes, queries = (x.filter(F.col("id").isNotNull()).select("id", "code").distinct() for x in (codes, queries))
    size = codes.count()
    count = max(4, min(16, math.ceil(BITS / max(math.log2(max(size, 2)), 4))))  # segment values about as many as codes
    first_ids = codes.withColumn("place", F.row_number().over(Window.partitionBy("code").orderBy("id"))).filter(F.col("place") <= k + 1)
    index = first_ids.groupBy("code").agg(F.collect_list("id").alias("ids")).checkpoint()
    keyed = index.select("code", "ids", F.posexplode(F.array(*[s for s, _ in _segments(F.col("code"), count)])).alias("segment", "value"))
    open_codes = queries.select(F.col("code").alias("asked")).distinct().checkpoint()
    widths = [w for _, w in _segments(F.col("asked"), count)]
    found, finished = None, []
    for radius in range(max(widths) + 1):
        probes = F.flatten(F.array(*[_within(i, value, width, radius) for i, (value, width) in enumerate(_segments(F.col("asked"), count))]))
        asked = open_codes.select("asked", F.explode(probes).alias("probe")).select("asked", "probe.*")
        hits = (asked.join(keyed, ["segment", "value"])
                .select("asked", F.bit_count(F.col("asked").bitwiseXOR(F.col("code"))).alias("distance"), F.explode("ids").alias("id")))
        # Ranks cut each task's hits before they are shuffled; parts keep a code with many neighbours
        # from meeting in one task. A code that several segments find has one rank.
        near = F.dense_rank().over(Window.partitionBy("asked", F.pmod("id", F.lit(PARTS))).orderBy("distance", "id"))
        best = (hits if found is None else hits.unionByName(found)).withColumn("near", near).filter(F.col("near") <= k + 1)
        best = best.groupBy("asked").agg(F.slice(F.sort_array(F.collect_set(F.struct("distance", "id"))), 1, k + 1).alias("top"))
        covered = count * (radius + 1) - 1 if radius < max(widths) else BITS
        # one of the k + 1 may be the query itself
        done = ((F.size("top") > k) & (F.get("top", F.lit(k))["distance"] <= covered)) | (F.size("top") >= size) | F.lit(covered >= BITS)
        best = best.withColumn("done", done).checkpoint()
        finished.append(best.filter("done").select("asked", "top"))
        found = best.filter("not done").select("asked", F.inline("top"))
        open_codes = open_codes.join(best.filter("done"), "asked", "left_anti").checkpoint()
        if open_codes.isEmpty():
            break
    results = finished[0]
    for part in finished[1:]:
        results = results.unionByName(part)
    ranked = (queries.join(results, F.col("code") == F.col("asked"))
              .select(F.col("id").alias("query_id"), F.slice(F.filter("top", lambda x: x["id"] != F.col("id")), 1, k).alias("top")))
    return ranked.select("query_id", F.posexplode("top").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias("id"), F.col("near.distance").cast("int").alias("distance"))


def _within(segment: int, value: Column, width: int, radius: int) -> Column:
    """Every value of a segment that differs in exactly ``radius`` bits."""
    flips = [sum(1 << b for b in bits) for bits in combinations(range(width), radius)]
    masks = F.array(*[F.lit(m) for m in flips]) if flips else F.array().cast("array<int>")
    return F.transform(masks, lambda m: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(m.cast("long")).alias("value")))
