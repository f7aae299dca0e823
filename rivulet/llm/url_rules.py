"""URL rules: a sort-merge range join between page addresses and nested rules.

A rule (host, path) fits a host with all its subdomains and every path that begins with the
rule's. Host labels are reversed, so ``m.example.net/en/a`` becomes ``net.example.m``. Each
page stands once for every ancestor of its host that a rule could name, and under such a
key a rule's paths are one interval, closed by a byte that no text contains. Intervals of
rules either nest or lie apart. One sorted sweep over interval bounds and pages therefore
works as a stack: an opening bound pushes, a closing bound pops, and a page finds the rule
on top, which is the longest that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Order of rows with one key in the sweep.
OPEN, PAGE, CLOSE = 0, 1, 2


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table of (host, path, verdict) rules."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case; empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    return F.encode(F.concat(F.array_join(labels, "."), F.lit("\x00"), path), "UTF-8")


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow",
               sweeps: int | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    Of several fitting rules the one with most characters wins, then the one with the
    longer host; of equal rules with different verdicts, ``block``. Null addresses and
    those without ``://`` have an empty host and path and the default verdict. Rules with a
    null or empty host are ignored. Repeated rows are each returned.

    Pages are dealt over ``sweeps`` sorted runs (by default one for each shuffle
    partition), whatever their host, and each run merges with its own copy of the rule
    bounds.
    """
    spark = pages.sparkSession
    sweeps = sweeps or int(spark.conf.get("spark.sql.shuffle.partitions"))
    usable = (rules.filter(F.coalesce(F.col("host"), F.lit("")) != "")
              .groupBy("host", F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict")))
    bounds = usable.select(_labels(F.col("host")).alias("labels"), "path", F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"), "verdict").alias("found"))
    deepest = bounds.agg(F.max(F.size("labels"))).first()[0] or 0
    runs = F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("run")
    start = _key(F.col("labels"), F.col("path"))
    nothing = F.lit(None)
    opening = bounds.select(runs, start.alias("key"), F.lit(OPEN).alias("kind"), "found", nothing.cast("bigint").alias("page_id"), nothing.cast("string").alias("url"), F.lit(0).alias("depth"))
    closing = bounds.select(runs, F.concat(start, F.lit(b"\xff")).alias("key"), F.lit(CLOSE).alias("kind"), "found", nothing.cast("bigint").alias("page_id"), nothing.cast("string").alias("url"), F.lit(0).alias("depth"))

    asked = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    labels = _labels(url_host(F.col("url")))
    ancestors = (asked.withColumn("labels", labels)
                 .withColumn("depth", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size("labels"), F.lit(deepest)))))))
    standing = ancestors.select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(sweeps)).cast("int").alias("run"),
        _key(F.slice("labels", F.lit(1), F.col("depth")), url_path(F.col("url"))).alias("key"),
        F.lit(PAGE).alias("kind"), F.lit(None).cast(bounds.schema["found"].dataType).alias("found"), "page_id", "url", "depth")

    in_order = W.partitionBy("run").orderBy("key", "kind")
    height = F.sum(F.when(F.col("kind") == OPEN, 1).when(F.col("kind") == CLOSE, -1).otherwise(0)).over(in_order.rowsBetween(W.unboundedPreceding, 0))
    # The top of the stack at height h is the last rule that was pushed to height h.
    top = F.last(F.when(F.col("kind") == OPEN, F.col("found")), ignorenulls=True).over(
        W.partitionBy("run", "height").orderBy("key", "kind").rowsBetween(W.unboundedPreceding, 0))
    swept = (standing.unionByName(opening).unionByName(closing).withColumn("height", height)
             .withColumn("top", F.when(F.col("height") > 0, top)).filter(F.col("kind") == PAGE))
    best = (swept.groupBy("run", "page_id", "url")
            .agg(F.max("top").alias("best"), F.sum(F.when(F.col("depth") == 1, 1).otherwise(0)).cast("int").alias("copies")))
    return (best.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
