"""Operators over sensor readings: validation, de-duplication, statistics and gaps.

Grouped statistics use ``groupBy`` so that Spark aggregates partially before the shuffle;
a hot sensor then costs one partial row per task, not a third of the table in one task.
Order-dependent results (running sums, gaps) go through :mod:`rivulet.operators.scan`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import (CONTROL_SPACE_NBSP, day_of, day_of_epoch_seconds, hour_of, hour_of_epoch_seconds,
                                    strip_chars)
from rivulet.operators.lateness import window_start_of
from rivulet.operators.scan import running

# Sensor fault code reported in place of a level.
FAULT_CODE = -1


def normalise_sensor_id(c) -> Column:
    """Strip U+0000..U+0020 and U+00A0 at both ends, then lower-case."""
    return F.lower(strip_chars(F.col(c) if isinstance(c, str) else c, CONTROL_SPACE_NBSP))


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Add ``clean_id`` and ``reason`` (null for usable rows) to raw readings."""
    clean_id = normalise_sensor_id("id")
    reason = (F.when(F.col("id").isNull(), F.lit("null id"))
              .when(F.col("ts").isNull(), F.lit("null ts"))
              .when(F.col("vc").isNull(), F.lit("null vc"))
              .when(F.col("vc") < 0, F.lit("negative vc"))
              .when(clean_id == "", F.lit("empty id")))
    return df.withColumns({"clean_id": clean_id, "reason": reason})


def clean_readings(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw readings into (kept, rejects).

    Kept rows carry the normalised id; rejects carry ``seq`` and a ``reason`` and keep the
    raw columns so they can be repaired. Kept plus rejected rows add up to the input.
    """
    tagged = with_reject_reason(df)
    kept = (tagged.filter(F.col("reason").isNull())
            .select("seq", F.col("clean_id").alias("id"), "ts", "vc", "gateway_id", "arrival"))
    rejects = tagged.filter(F.col("reason").isNotNull()).select("seq", "reason", *[c for c in df.columns if c != "seq"])
    return kept, rejects


def latest_levels(df: DataFrame) -> DataFrame:
    """Per id, the reading with the greatest ts, among equal ones that with the greatest seq.

    The order in which rows come, and rows that come twice, make no difference, so results of
    parts of a table can be united and taken again.
    """
    found = F.max_by(F.struct("ts", "vc", "seq", "gateway_id", "arrival"), F.struct("ts", "seq"))
    return df.groupBy("id").agg(found.alias("latest")).select("id", "latest.*")


def dedupe_readings(df: DataFrame) -> DataFrame:
    """Keep the first arrival (lowest seq) of each distinct (id, ts, vc, gateway_id).

    A ``groupBy`` with ``min(seq)`` and ``min_by(arrival, seq)`` (fixed-width buffers, so a
    hash aggregate) collapses re-deliveries on the map side before they are shuffled;
    nulls group together.
    """
    keys = ["id", "ts", "vc", "gateway_id"]
    first = df.groupBy(*keys).agg(F.min("seq").alias("seq"), F.min_by("arrival", "seq").alias("arrival"))
    return first.select("seq", *keys, "arrival")


def hourly_stats(df: DataFrame) -> DataFrame:
    """Per exact id and UTC hour of ts: rows, levels and min/max/mean/sum of vc."""
    base = df.filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return (base.groupBy("id", hour_of_epoch_seconds("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("vc").alias("levels"),
                 F.min("vc").alias("vc_min"),
                 F.max("vc").alias("vc_max"),
                 F.avg(F.col("vc").cast("double")).alias("vc_avg"),
                 F.sum(F.col("vc").cast("long")).alias("vc_sum")))


def fault_report(df: DataFrame) -> DataFrame:
    """Per exact id and UTC day of ts: rows, faults (vc = -1) and missing levels, where any."""
    base = df.filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
    agg = (base.groupBy("id", day_of_epoch_seconds("ts").alias("day"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("vc") == FAULT_CODE, 1)).alias("faults"),
                F.count(F.when(F.col("vc").isNull(), 1)).alias("missing")))
    return agg.filter((F.col("faults") > 0) | (F.col("missing") > 0))


def reading_gaps(df: DataFrame, min_gap_seconds: int = 600, block_width: int | None = None) -> DataFrame:
    """Stretches longer than ``min_gap_seconds`` between consecutive distinct ts of an id.

    Times are first cut into cells too short to hold such a gap. Of each sensor's cell only the
    first and last time matter, so a sensor that reports often is reduced before the shuffle. A gap
    then lies between a cell's first time and the running maximum over the sensor's earlier cells.
    """
    timed = df.filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
    cells = timed.groupBy("id", window_start_of("ts", max(min_gap_seconds, 0) + 1).alias("cell")).agg(
        F.max("ts").alias("last"), F.min("ts").alias("gap_end"))
    prev = running(cells.drop("cell"), "gap_end", {"gap_start": ("max", F.col("last"))}, keys=["id"], inclusive=False,
                   block_width=block_width, bounds_from=df.select(F.col("ts").alias("gap_end")))
    seconds = F.col("gap_end") - F.col("gap_start")
    return prev.filter(seconds > min_gap_seconds).select("id", "gap_start", "gap_end", seconds.alias("seconds"))


def keyed_running_sum(df: DataFrame, block_width: int | None = None) -> DataFrame:
    """Per reading: the running sum of its id's vc so far, and the ts of the id's first row.

    Sums widen to bigint (no 32-bit wrap) and stay null while every vc so far is null.
    Rows with a null id are left out.
    """
    base = df.filter(F.col("id").isNotNull())
    out = running(base, "seq", {
        "vc_total": ("sum", F.col("vc").cast("long")),
        "first_ts": ("first", F.col("ts"), F.col("seq")),
    }, keys=["id"], inclusive=True, block_width=block_width)
    return out.select("seq", "id", F.col("first_ts").alias("ts"), F.col("vc_total").alias("vc"))


def delivery_delay(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per gateway and UTC hour of arrival: rows and the delay from event time to arrival.

    The delay is arrival minus event time in seconds; quantiles are approximate (rank
    error 1/``accuracy``), built as mergeable per-task summaries.
    """
    timed = df.filter(F.col("ts").isNotNull())
    delay = (F.unix_seconds(F.col("arrival")) - F.col("ts")).alias("delay")
    agg = timed.select("gateway_id", hour_of("arrival").alias("hour"), delay).groupBy("gateway_id", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("q"),
        F.max("delay").alias("max_delay"))
    return agg.select("gateway_id", "hour", "rows", F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p95_delay"),
                      "max_delay")


def level_trend(df: DataFrame) -> DataFrame:
    """Per sensor and UTC day: healthy readings and the least-squares slope of level per hour.

    Healthy means vc >= 0 (faults left out). The slope is null with fewer than two distinct times.
    Times count from the start of the day, since whole epoch seconds would cost digits.
    """
    healthy = df.filter(F.col("id").isNotNull() & F.col("ts").isNotNull() & (F.col("vc") >= 0))
    agg = healthy.groupBy("id", day_of_epoch_seconds("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col("vc").cast("double"), F.pmod("ts", F.lit(86400)).cast("double")).alias("slope"))
    return agg.select("id", "day", "n", (F.col("slope") * 3600).alias("slope_per_hour"))


def site_report(df: DataFrame, gateways: DataFrame) -> DataFrame:
    """Per site and UTC day of arrival, also where nothing arrived: what its gateways delivered.

    ``gateways`` and ``silent`` count the site's gateways and those without a reading that day,
    ``sensors`` the distinct ids, ``faults`` and ``missing`` the readings with a fault code and
    without a level. Readings of gateways that are not listed do not count. Days run from the
    first to the last reading.
    """
    listed = df.join(gateways.select("gateway_id", "site"), "gateway_id").withColumn("day", day_of("arrival"))
    # One row per sensor and gateway first, so that a large site's readings never meet in one task.
    per_sensor = listed.groupBy("site", "day", "gateway_id", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("vc") == FAULT_CODE, 1)).alias("faults"), F.count(F.when(F.col("vc").isNull(), 1)).alias("missing"))
    delivered = per_sensor.groupBy("site", "day").agg(
        F.count_distinct("gateway_id").alias("active"), F.count_distinct("id").alias("sensors"), *[F.sum(c).alias(c) for c in ("rows", "faults", "missing")])
    days = F.sequence(*[listed.agg(end("day").alias("day")).scalar() for end in (F.min, F.max)])
    sites = gateways.groupBy("site").agg(F.count(F.lit(1)).alias("gateways")).withColumn("day", F.explode(days))
    found = sites.join(delivered, ["site", "day"], "left").fillna(0, ["active", "sensors", "rows", "faults", "missing"])
    return found.select("site", "day", "gateways", (F.col("gateways") - F.col("active")).alias("silent"), "rows", "sensors", "faults", "missing")


def hourly_levels(df: DataFrame) -> DataFrame:
    """Per sensor and UTC hour, silent hours included: ``ts`` and ``vc`` of its last usable reading before the hour's end.

    Hours run from the first to the last arrival. "Last" goes by event time, then by ``seq``, so
    late deliveries count from their own time on; both columns are null before a sensor's first
    reading. Readings are reduced to one row per sensor and hour before anything is carried
    forward, so a sensor's window holds no more rows than there are hours.
    """
    first, last = (df.agg(end(hour_of("arrival")).alias("hour")).scalar() for end in (F.min, F.max))
    usable = clean_readings(df)[0].withColumn("hour", F.greatest(hour_of_epoch_seconds("ts"), first))
    reported = usable.groupBy("id", "hour").agg(F.max_by(F.struct("ts", "vc"), F.struct("ts", "seq")).alias("found"))
    hours = F.explode(F.sequence(first, last, F.expr("interval 1 hour")))
    grid = usable.select("id").distinct().withColumn("hour", hours).join(reported, ["id", "hour"], "left")
    known = F.last("found", ignorenulls=True).over(Window.partitionBy("id").orderBy("hour"))
    return grid.withColumn("known", known).select("id", "hour", "known.ts", "known.vc")


def with_valve_setting(df: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Every usable reading with the valve's ``setting`` at its time, the sum of all commands up to then.

    ``commands`` counts them and ``last_command`` is the time of the latest. A valve starts at
    0. Commands count from their event time on, however late they were delivered; re-deliveries
    (equal sensor, time and value) count once. Those without an id, time or value are ignored.
    """
    given = (adjustments.select(normalise_sensor_id("id").alias("id"), "ts", "v").filter("id <> '' and ts is not null and v is not null").distinct()
             .groupBy("id", "ts").agg(F.sum(F.col("v").cast("long")).alias("moved"), F.count(F.lit(1)).alias("given")))
    merged = clean_readings(df)[0].select("seq", "id", "ts", "vc").unionByName(given, allowMissingColumns=True)
    # Commands have no seq and nulls sort first, so those of the same second come before the reading.
    known = running(merged, "ts", {"setting": ("sum", F.col("moved")), "commands": ("sum", F.col("given")),
                                   "last_command": ("max", F.when(F.col("seq").isNull(), F.col("ts")))},
                    keys=["id"], tiebreak=["seq"], bounds_from=df.select("ts"))
    return known.filter("seq is not null").fillna(0, ["setting", "commands"]).select("seq", "id", "ts", "vc", "setting", "commands", "last_command")
