"""Jobs over the ``readings``, ``adjustments`` and ``gateways`` tables of a folder.

Each job takes a session and the folder holding the tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.render import labelled_line, sensor_text
from rivulet.operators import lateness, models, readings, sketches, transforms, windows
from rivulet.operators.joins import interval_join_with_late, neighbour_levels, window_join
from rivulet.sources.tables import read_table

HOT_SENSOR = "sensor_1"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def map_sensor_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading mapped to one value: its id as stored."""
    return transforms.map_project(_readings(spark, folder), "seq", "id")


def filter_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Only the readings whose id is exactly the hot sensor's."""
    return transforms.filter_rows(_readings(spark, folder), F.col("id") == HOT_SENSOR)


def flatmap_sensor_fields(spark: SparkSession, folder: str) -> DataFrame:
    """sensor_1 emits its id; sensor_2 emits its time then its level; others emit nothing."""
    return transforms.flat_map(_readings(spark, folder), transforms.sensor_fields(), keep=["seq"])


def rewrite_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Event times shifted by the first matching rule (+7 s for last digit 6, +8 s for 8)."""
    return transforms.shift_event_times(_readings(spark, folder).select("seq", "id", "ts", "vc"))


def route_hot_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading tagged with exactly one route: 'sensor_1' or 'others'."""
    df = _readings(spark, folder).select("seq", "id", "ts", "vc")
    return transforms.route(df, [(HOT_SENSOR, F.col("id") == HOT_SENSOR)], "others")


def render_labelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each routed reading as a console line prefixed by its route's label."""
    routed = route_hot_sensor(spark, folder)
    return routed.select("seq", labelled_line(F.col("route"), sensor_text()).alias("line"))


def key_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Readings hash-partitioned by their exact sensor id, one key per partition group."""
    return transforms.key_by(_readings(spark, folder), F.col("id"), name="key")


def connect_two_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Levels and text lines merged into one tagged stream of strings."""
    lines = read_table(spark, folder, "text_lines")
    return transforms.connect(_readings(spark, folder), F.col("vc"), lines, F.col("value"), "number", "letter")


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Usable readings with normalised ids (rejects: see :func:`readings.clean_readings`)."""
    kept, _ = readings.clean_readings(_readings(spark, folder))
    return kept


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings without re-deliveries, keeping each first arrival."""
    return readings.dedupe_readings(_readings(spark, folder))


def hourly_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact sensor id and UTC hour of event time: rows, levels and min/max/mean/total level."""
    return readings.hourly_stats(_readings(spark, folder))


def sensor_fault_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: rows, fault codes (-1) and missing levels, where there are any."""
    return readings.fault_report(_readings(spark, folder))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of more than ten minutes between consecutive distinct event times of a sensor."""
    return readings.reading_gaps(_readings(spark, folder))


def keyed_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: its sensor's running level total and the time of the sensor's first reading."""
    return readings.keyed_running_sum(_readings(spark, folder))


def watermark_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Event time in ms and the watermark after each reading, tolerating no disorder."""
    df = lateness.with_watermark(_readings(spark, folder).select("seq", "ts"), delay_seconds=0)
    return df.select("seq", "event_ms", "watermark_ms")


def watermark_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Event time in ms and the watermark after each reading, tolerating 3 s of disorder."""
    df = lateness.with_watermark(_readings(spark, folder).select("seq", "ts"), delay_seconds=3)
    return df.select("seq", "event_ms", "watermark_ms")


def classify_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading labelled on time, re-firing or late against its 10 s window (3 s delay, 3 s lateness)."""
    df = lateness.classify(_readings(spark, folder).select("seq", "ts"))
    return df.select("seq", lateness.as_timestamp(F.col("window_start")).alias("window_start"), "class")


def window_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """10 s event-time windows emitted once under a 3 s watermark; later rows are dropped."""
    return lateness.event_time_windows(_readings(spark, folder).select("seq", "ts", "vc"))


def window_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings arriving after their 10 s window closed (3 s delay plus 3 s allowed lateness)."""
    df = lateness.late_rows(_readings(spark, folder).select("seq", "id", "ts", "vc"))
    return df.select("seq", "id", "ts", "vc", "window_start")


def late_data_event_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every emission of 10 s windows under 3 s delay and 3 s allowed lateness."""
    emissions, _ = lateness.window_emissions(_readings(spark, folder).select("seq", "id", "ts", "vc"))
    return emissions


def late_data_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """The late-row side output of :func:`late_data_event_windows`."""
    _, late = lateness.window_emissions(_readings(spark, folder).select("seq", "id", "ts", "vc"))
    return late


def keyed_event_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Even-time readings keyed by time parity, counted in 10 s windows under a zero-delay watermark."""
    df = _readings(spark, folder).select("seq", "ts")
    even = (F.col("ts") % 2) == 0
    return lateness.keyed_event_windows(df, key=(F.col("ts") % 2).cast("long"), keep=even)


def late_rate_per_gateway(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway and UTC hour of arrival: rows, re-firing rows and late rows."""
    return lateness.late_rate_by_source(_readings(spark, folder).select("seq", "ts", "gateway_id", "arrival"))


def gateway_watermark_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway: last arrival, watermark, idleness and the joint watermark of active gateways."""
    gateways = read_table(spark, folder, "gateways")
    return lateness.source_watermarks(_readings(spark, folder).select("gateway_id", "arrival", "ts"), gateways)


def arrival_window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Each 10 s arrival window folded to one reading: first id, latest arrival, summed level."""
    return windows.window_reduce(_readings(spark, folder))


def arrival_window_sum_text(spark: SparkSession, folder: str) -> DataFrame:
    """Summed level of each 10 s arrival window, as decimal text."""
    return windows.window_sum_text(_readings(spark, folder))


def arrival_window_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Each 10 s arrival window whole: bounds, row count and every reading in seq order."""
    return windows.window_contents(_readings(spark, folder))


def arrival_window_aggregate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental count and sum per 10 s arrival window, finished with a report line."""
    return windows.window_aggregate_report(_readings(spark, folder))


def format_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """One report line per 10 s event-time window: bounds, count and readings."""
    return windows.event_window_report(_readings(spark, folder))


def window_join_readings_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Readings paired with valve adjustments of the same sensor in the same 10 s window."""
    adjustments = read_table(spark, folder, "adjustments")
    return window_join(_readings(spark, folder), adjustments)


def interval_join_with_late_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Readings paired with adjustments within 2 s either way; late rows are set aside."""
    adjustments = read_table(spark, folder, "adjustments")
    return interval_join_with_late(_readings(spark, folder), adjustments).pairs


def interval_join_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings (side ``left``) and adjustments (``right``) that the interval join set aside as late."""
    joined = interval_join_with_late(_readings(spark, folder), read_table(spark, folder, "adjustments"))
    nothing = F.lit(None).cast("int")
    left = joined.late_left.select(F.lit("left").alias("side"), "seq", "id", "ts", "vc", nothing.alias("v"))
    return left.unionByName(joined.late_right.select(F.lit("right").alias("side"), "seq", "id", "ts", nothing.alias("vc"), "v"))


def adjustment_effect(spark: SparkSession, folder: str) -> DataFrame:
    """For each valve adjustment, the level just before and the first level after it."""
    adjustments = read_table(spark, folder, "adjustments")
    return neighbour_levels(adjustments, _readings(spark, folder))


def approx_distinct_sensors_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sensors per UTC hour of event time (HyperLogLog++, 1% error)."""
    return sketches.distinct_per_hour(_readings(spark, folder))


def approx_level_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of each sensor's daily level."""
    return sketches.daily_quantiles(_readings(spark, folder))


def level_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable reading scored against its sensor's learned level profile for that hour."""
    df = _readings(spark, folder)
    return models.score_levels(df, models.fit_level_model(df))


def sensor_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors grouped by the shape of their hourly water-level profile (k-means, k = 4)."""
    return models.cluster_profiles(models.hourly_profiles(_readings(spark, folder)), k=4)


def clean_readings_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of :func:`clean_readings`: rejected readings with seq and reason."""
    _, rejects = readings.clean_readings(_readings(spark, folder))
    return rejects


def gateway_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway and hour of arrival: median, 95th percentile and maximum delivery delay in seconds."""
    return readings.delivery_delay(_readings(spark, folder))


def sensor_level_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and day: the least-squares slope of its healthy level, in level units per hour."""
    return readings.level_trend(_readings(spark, folder))


def late_window_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time windows whose published totals lack late readings, with the complete totals."""
    return lateness.window_corrections(read_table(spark, folder, "readings"))


def site_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and day: readings delivered, silent gateways and faults, with zeros where nothing arrived."""
    return readings.site_report(read_table(spark, folder, "readings"), read_table(spark, folder, "gateways"))


def hourly_levels_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor's level at the end of every hour, carried over hours without a reading."""
    return readings.hourly_levels(_readings(spark, folder))


def readings_with_valve_setting(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable reading with the valve setting that held at its time."""
    return readings.with_valve_setting(_readings(spark, folder), read_table(spark, folder, "adjustments"))


def watermark_delay_choice(spark: SparkSession, folder: str) -> DataFrame:
    """For each watermark delay, how many readings the first results of ten-second windows would miss."""
    return lateness.delays_needed(_readings(spark, folder))
