"""Event time, watermarks and late data over a table ordered by arrival (``seq``).

A stream processor advances its watermark per row: after a row with event time ``t`` the
watermark is ``max(t so far) - delay - 1 ms``. A tumbling window ``[S, E)`` fires once the
watermark reaches ``E - 1 ms`` and closes ``lateness`` later. For a row whose window ends at
``E`` and ``M``, the greatest event time of *earlier* rows:

==========  =================================  ===========================================
class       condition                          effect
==========  =================================  ===========================================
on_time     M is null or M < E + delay         part of the window's first result
refire      E + delay <= M < E + delay + late  the window is emitted again, in full
late        M >= E + delay + lateness          only the late-row side output
==========  =================================  ===========================================

``M`` is a running maximum in ``seq`` order over the whole input, computed by
:func:`rivulet.operators.scan.running` in blocks, never in one task. Times are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import hour_of, utc_text
from rivulet.operators.scan import running

ON_TIME, REFIRE, LATE = "on_time", "refire", "late"


def window_start_of(ts, size: int) -> Column:
    """Start (epoch seconds) of the epoch-aligned tumbling window of ``size`` seconds."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return t - F.pmod(t, F.lit(size))


def as_timestamp(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def with_watermark(df: DataFrame, ts: str = "ts", delay_seconds: int = 0, order: str = "seq",
                   block_width: int | None = None) -> DataFrame:
    """Add ``event_ms`` and ``watermark_ms``: the watermark after each row in ``order``.

    Rows with a null time leave the watermark unchanged; it is null until a time is seen.
    """
    out = running(df, order, {"__max_ts": ("max", F.col(ts))}, inclusive=True, block_width=block_width)
    return out.withColumns({
        "event_ms": F.col(ts) * 1000,
        "watermark_ms": F.col("__max_ts") * 1000 - delay_seconds * 1000 - 1,
    }).drop("__max_ts")


def with_prior_max(df: DataFrame, ts: str = "ts", order: str = "seq", name: str = "prior_max",
                   block_width: int | None = None, seed: int | None = None) -> DataFrame:
    """Add the greatest non-null ``ts`` of rows strictly earlier in ``order``.

    ``seed`` is the greatest time of rows before this input (an earlier micro-batch).
    """
    out = running(df, order, {name: ("max", F.col(ts))}, inclusive=False, block_width=block_width)
    if seed is not None:
        out = out.withColumn(name, F.greatest(F.col(name), F.lit(seed)))
    return out


def classify(df: DataFrame, size: int = 10, delay: int = 3, lateness: int = 3, ts: str = "ts",
             order: str = "seq", block_width: int | None = None, seed: int | None = None) -> DataFrame:
    """Add ``window_start`` (epoch seconds), ``window_end`` and ``class`` to every row.

    ``seed`` carries the greatest time seen before this input, for incremental use.
    """
    out = with_prior_max(df, ts, order, "__m", block_width, seed)
    start = window_start_of(ts, size)
    end = start + size
    m = F.col("__m")
    cls = (F.when(F.col(ts).isNull(), F.lit(None))
           .when(m.isNull() | (m < end + delay), F.lit(ON_TIME))
           .when(m < end + delay + lateness, F.lit(REFIRE))
           .otherwise(F.lit(LATE)))
    return out.withColumns({"window_start": start, "window_end": end, "class": cls}).drop("__m")


def _sum_or_null(c: Column) -> Column:
    return F.sum(c.cast("long"))


def event_time_windows(df: DataFrame, size: int = 10, delay: int = 3, ts: str = "ts", vc: str = "vc",
                       block_width: int | None = None) -> DataFrame:
    """Tumbling event-time windows emitted once; rows arriving after the window fired are dropped.

    Windows still open at the end of input are emitted. Returns window_start, window_end
    (timestamps), row_count and vc_sum.
    """
    timed = df.filter(F.col(ts).isNotNull())
    classed = classify(timed, size, delay, 0, ts, block_width=block_width)
    kept = classed.filter(F.col("class") == ON_TIME)
    agg = kept.groupBy("window_start").agg(F.count(F.lit(1)).alias("row_count"), _sum_or_null(F.col(vc)).alias("vc_sum"))
    return agg.select(as_timestamp(F.col("window_start")).alias("window_start"),
                      as_timestamp(F.col("window_start") + size).alias("window_end"), "row_count", "vc_sum")


def late_rows(df: DataFrame, size: int = 10, delay: int = 3, lateness: int = 3, ts: str = "ts",
              block_width: int | None = None) -> DataFrame:
    """The rows that arrive after their window has closed, with their window's start."""
    timed = df.filter(F.col(ts).isNotNull())
    classed = classify(timed, size, delay, lateness, ts, block_width=block_width)
    late = classed.filter(F.col("class") == LATE)
    return late.withColumn("window_start", as_timestamp(F.col("window_start"))).drop("window_end", "class")


def window_emissions(df: DataFrame, size: int = 10, delay: int = 3, lateness: int = 3, ts: str = "ts",
                     vc: str = "vc", block_width: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Every result a window emits under allowed lateness, and the late-row side output.

    Emissions: ``firing`` 0 is the first result over the window's on-time rows (if any);
    the k-th re-firing row emits the window again with all on-time rows and re-firing rows
    up to it. Returns (emissions, late rows).
    """
    timed = df.filter(F.col(ts).isNotNull())
    classed = classify(timed, size, delay, lateness, ts, block_width=block_width)
    classed = classed.withColumn("__v", F.col(vc).cast("long"))
    on_time = (classed.filter(F.col("class") == ON_TIME).groupBy("window_start")
               .agg(F.count(F.lit(1)).alias("n0"), F.sum("__v").alias("s0"), F.count("__v").alias("c0")))
    refires = classed.filter(F.col("class") == REFIRE)
    # Number each window's re-firing rows and sum them in seq order; a blocked keyed scan,
    # so even a window with a great many re-firing rows is spread over tasks.
    refires = running(refires, "seq", {"firing": ("sum", F.lit(1).cast("long")), "s1": ("sum", F.col("__v")),
                                       "c1": ("sum", F.col("__v").isNotNull().cast("long"))},
                      keys=["window_start"], inclusive=True, block_width=block_width)
    refires = refires.select("window_start", "firing", "s1", "c1")
    re = refires.join(on_time, "window_start", "left")
    re = re.select("window_start", F.col("firing").cast("int").alias("firing"),
                   (F.coalesce(F.col("n0"), F.lit(0)) + F.col("firing")).alias("row_count"),
                   F.when((F.coalesce(F.col("c0"), F.lit(0)) + F.col("c1")) > 0,
                          F.coalesce(F.col("s0"), F.lit(0)) + F.coalesce(F.col("s1"), F.lit(0))).alias("vc_sum"))
    first = on_time.select("window_start", F.lit(0).alias("firing"), F.col("n0").alias("row_count"),
                           F.col("s0").alias("vc_sum"))
    emissions = first.unionByName(re).select(
        as_timestamp(F.col("window_start")).alias("window_start"),
        as_timestamp(F.col("window_start") + size).alias("window_end"),
        "firing", F.col("row_count").cast("long").alias("row_count"), F.col("vc_sum").cast("long").alias("vc_sum"))
    late = classed.filter(F.col("class") == LATE).select("seq", "id", ts, vc)
    return emissions, late


def keyed_event_windows(df: DataFrame, key: Column, keep: Column | None = None, size: int = 10,
                        ts: str = "ts", block_width: int | None = None) -> DataFrame:
    """Per key and tumbling event-time window, count rows under a zero-delay watermark.

    ``keep`` filters rows first (the watermark only sees kept rows); a kept row is dropped
    as late when the greatest time among earlier kept rows is at least its window's end.
    """
    base = df.filter(F.col(ts).isNotNull())
    if keep is not None:
        base = base.filter(keep)
    base = base.withColumn("key", key)
    m = with_prior_max(base, ts, name="__m", block_width=block_width)
    start = window_start_of(ts, size)
    kept = m.filter(F.col("__m").isNull() | (F.col("__m") < start + size))
    agg = kept.groupBy("key", start.alias("ws")).agg(F.count(F.lit(1)).alias("row_count"))
    return agg.select("key", as_timestamp(F.col("ws")).alias("window_start"),
                      as_timestamp(F.col("ws") + size).alias("window_end"), "row_count")


def late_rate_by_source(df: DataFrame, source: str = "gateway_id", arrival: str = "arrival", size: int = 10,
                        delay: int = 3, lateness: int = 3, block_width: int | None = None) -> DataFrame:
    """Per source and UTC hour of arrival: rows, re-firing rows and late rows."""
    timed = df.filter(F.col("ts").isNotNull())
    classed = classify(timed, size, delay, lateness, block_width=block_width)
    return (classed.groupBy(source, hour_of(arrival).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("class") == REFIRE, 1)).alias("refire"),
                 F.count(F.when(F.col("class") == LATE, 1)).alias("late")))


def source_watermarks(df: DataFrame, sources: DataFrame, source: str = "gateway_id", arrival: str = "arrival",
                      ts: str = "ts", idle_seconds: int = 5) -> DataFrame:
    """Per expected source: last arrival, event-time watermark, idleness and joint watermark.

    A source is idle when it sent nothing or its last arrival is more than ``idle_seconds``
    before the latest arrival overall. The joint watermark is the least watermark over
    sources that are not idle, null if there is none or one of them has no watermark.
    Rows from sources not in ``sources`` are ignored.
    """
    known = df.join(sources.select(source), source, "left_semi")
    per = known.groupBy(source).agg(F.max(arrival).alias("last_arrival"), F.max(ts).alias("watermark"))
    # One row per expected source: the table below is as small as ``sources``.
    rep = sources.select(source).distinct().join(per, source, "left")
    everything = Window.partitionBy()
    latest = F.max("last_arrival").over(everything)
    rep = rep.withColumn("is_idle", F.col("last_arrival").isNull()
                         | (F.col("last_arrival") < latest - F.expr(f"INTERVAL {int(idle_seconds)} SECONDS")))
    active = ~F.col("is_idle")
    n_active = F.count(F.when(active, 1)).over(everything)
    n_null = F.count(F.when(active & F.col("watermark").isNull(), 1)).over(everything)
    least = F.min(F.when(active, F.col("watermark"))).over(everything)
    joint = F.when((n_active > 0) & (n_null == 0), least)
    return rep.select(source, "last_arrival", "watermark", "is_idle", joint.alias("joint_watermark"))


def emission_lines(emissions: DataFrame) -> DataFrame:
    """Each window emission as a report line: bounds, firing, count and sum.

    ``window [S, E) firing K: N rows, sum V`` with bounds to the millisecond in UTC.
    """
    line = F.concat(F.lit("window ["), utc_text(F.col("window_start")), F.lit(", "), utc_text(F.col("window_end")),
                    F.lit(") firing "), F.col("firing").cast("string"), F.lit(": "),
                    F.col("row_count").cast("string"), F.lit(" rows, sum "),
                    F.coalesce(F.col("vc_sum").cast("string"), F.lit("null")))
    return emissions.select("window_start", "firing", line.alias("line"))


def window_corrections(df: DataFrame, size: int = 10, delay: int = 3, lateness: int = 3, ts: str = "ts", vc: str = "vc") -> DataFrame:
    """Published and complete totals of every window that has late rows.

    Published are the rows that :func:`window_emissions` counts; a window of late rows alone
    was never published and has 0 of them.
    """
    classed = classify(df.filter(F.col(ts).isNotNull()), size, delay, lateness, ts)
    on_time = F.col("class") != LATE
    totals = classed.groupBy("window_start").agg(
        F.count(F.when(on_time, 1)).alias("published_rows"), _sum_or_null(F.when(on_time, F.col(vc))).alias("published_sum"),
        F.count(F.lit(1)).alias("full_rows"), _sum_or_null(F.col(vc)).alias("full_sum"))
    bounds = [as_timestamp(F.col("window_start")).alias("window_start"), as_timestamp(F.col("window_start") + size).alias("window_end")]
    return totals.filter("full_rows > published_rows").select(*bounds, "published_rows", "published_sum", "full_rows", "full_sum")


def delays_needed(df: DataFrame, size: int = 10, ts: str = "ts", order: str = "seq") -> DataFrame:
    """How many rows the first results of event-time windows would miss under each watermark delay.

    A row needs the least ``delay`` (whole seconds) under which its window is still open when it
    arrives. Per delay that some row needs: ``readings`` that need exactly it, ``missed`` those
    that need more, and ``missed_share`` of all rows with a time.
    """
    timed = with_prior_max(df.filter(F.col(ts).isNotNull()), ts, order)
    behind = F.col("prior_max") - (window_start_of(ts, size) + size) + 1
    needed = timed.groupBy(F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0)).cast("long").alias("delay")).agg(F.count(F.lit(1)).alias("readings")).checkpoint()
    total = needed.agg(F.sum("readings")).scalar()
    met = running(needed, "delay", {"met": ("sum", F.col("readings"))})
    return met.withColumn("missed", total - F.col("met")).select("delay", "readings", "missed", (F.col("missed") / total).alias("missed_share"))
