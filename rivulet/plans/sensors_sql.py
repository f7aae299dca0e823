"""Reference SQL (DuckDB dialect) for the jobs in :mod:`rivulet.plans.sensors`.

Each statement computes the same rows as its job, written as a plain single-machine
query over the tables registered as views; the test suite compares the two.
"""

_SENSOR_TEXT = ("'WaterSensor{id=''' || coalesce(id, 'null') || ''', ts=' || coalesce(CAST(ts AS VARCHAR), 'null')"
                " || ', vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || '}'")

MAP_SENSOR_IDS_SQL = "SELECT seq, id FROM readings"

FILTER_SENSOR_READINGS_SQL = "SELECT seq, id, ts, vc, gateway_id, arrival FROM readings WHERE id = 'sensor_1'"

FLATMAP_SENSOR_FIELDS_SQL = """
SELECT seq, 0 AS pos, id AS value FROM readings WHERE id = 'sensor_1'
UNION ALL SELECT seq, 0, CAST(ts AS VARCHAR) FROM readings WHERE id = 'sensor_2'
UNION ALL SELECT seq, 1, CAST(vc AS VARCHAR) FROM readings WHERE id = 'sensor_2'
"""

REWRITE_EVENT_TIMES_SQL = """
SELECT seq, id, CASE WHEN ts % 10 = 6 THEN ts + 7 WHEN ts % 10 = 8 THEN ts + 8 ELSE ts END AS ts, vc
FROM readings
"""

ROUTE_HOT_SENSOR_SQL = """
SELECT CASE WHEN id = 'sensor_1' THEN 'sensor_1' ELSE 'others' END AS route, seq, id, ts, vc FROM readings
"""

RENDER_LABELLED_LINES_SQL = f"""
SELECT seq, CASE WHEN id = 'sensor_1' THEN 'sensor_1' ELSE 'others' END || '> ' || {_SENSOR_TEXT} AS line
FROM readings
"""

CONNECT_TWO_STREAMS_SQL = """
SELECT 'number' AS side, seq, CAST(vc AS VARCHAR) AS value FROM readings
UNION ALL SELECT 'letter', seq, value FROM text_lines
"""

CLEAN_READINGS_SQL = """
WITH t AS (
  SELECT *, lower(regexp_replace(id, '^[\\x00-\\x20\\x{A0}]+|[\\x00-\\x20\\x{A0}]+$', '', 'g')) AS clean_id
  FROM readings)
SELECT seq, clean_id AS id, ts, vc, gateway_id, arrival FROM t
WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL AND vc >= 0 AND clean_id <> ''
"""

DEDUPE_READINGS_SQL = """
SELECT seq, id, ts, vc, gateway_id, arrival FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts, vc, gateway_id ORDER BY seq) AS rn FROM readings)
WHERE rn = 1
"""

HOURLY_SENSOR_STATS_SQL = """
SELECT id, to_timestamp(ts - ((ts % 3600) + 3600) % 3600) AS hour, count(*) AS rows, count(vc) AS levels,
       min(vc) AS vc_min, max(vc) AS vc_max, avg(vc)::DOUBLE AS vc_avg, sum(vc)::BIGINT AS vc_sum
FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

SENSOR_FAULT_REPORT_SQL = """
SELECT id, CAST(to_timestamp(ts) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE vc = -1) AS faults, count(*) FILTER (WHERE vc IS NULL) AS missing
FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE vc = -1) > 0 OR count(*) FILTER (WHERE vc IS NULL) > 0
"""

READING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT id, ts FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL),
l AS (SELECT id, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS gap_start, ts AS gap_end FROM d)
SELECT id, gap_start, gap_end, gap_end - gap_start AS seconds FROM l WHERE gap_end - gap_start > 600
"""

KEYED_RUNNING_SUM_SQL = """
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       (sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING))::BIGINT AS vc
FROM readings WHERE id IS NOT NULL
"""

WATERMARK_MONOTONIC_SQL = """
SELECT seq, ts * 1000 AS event_ms, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) * 1000 - 1 AS watermark_ms
FROM readings
"""

WATERMARK_BOUNDED_SQL = """
SELECT seq, ts * 1000 AS event_ms,
       max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) * 1000 - 3000 - 1 AS watermark_ms
FROM readings
"""

# Rows with their window start and M, the greatest ts of earlier rows (in seq order).
_CLASSED = """
WITH m AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ts - ((ts % 10) + 10) % 10 AS ws
  FROM readings {where}),
c AS (
  SELECT *, CASE WHEN ts IS NULL THEN NULL
                 WHEN m IS NULL OR m < ws + 13 THEN 'on_time'
                 WHEN m < ws + 16 THEN 'refire' ELSE 'late' END AS class
  FROM m)
"""

CLASSIFY_LATENESS_SQL = _CLASSED.format(where="") + "SELECT seq, to_timestamp(ws) AS window_start, class FROM c"

WINDOW_EVENT_TIME_SQL = _CLASSED.format(where="WHERE ts IS NOT NULL") + """
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS row_count,
       sum(vc)::BIGINT AS vc_sum
FROM c WHERE class = 'on_time' GROUP BY ws
"""

WINDOW_LATE_ROWS_SQL = _CLASSED.format(where="WHERE ts IS NOT NULL") + """
SELECT seq, id, ts, vc, to_timestamp(ws) AS window_start FROM c WHERE class = 'late'
"""

LATE_DATA_EVENT_WINDOWS_SQL = _CLASSED.format(where="WHERE ts IS NOT NULL") + """
, first_result AS (
  SELECT ws, 0 AS firing, count(*) AS row_count, sum(vc)::BIGINT AS vc_sum
  FROM c WHERE class = 'on_time' GROUP BY ws),
refires AS (
  SELECT ws, row_number() OVER (PARTITION BY ws ORDER BY seq) AS firing, seq FROM c WHERE class = 'refire'),
again AS (
  SELECT r.ws, r.firing,
         (SELECT count(*) FROM c WHERE c.ws = r.ws AND (c.class = 'on_time' OR (c.class = 'refire' AND c.seq <= r.seq)))
           AS row_count,
         (SELECT sum(vc)::BIGINT FROM c WHERE c.ws = r.ws AND (c.class = 'on_time' OR (c.class = 'refire' AND c.seq <= r.seq)))
           AS vc_sum
  FROM refires r)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, firing::INTEGER AS firing,
       row_count, vc_sum
FROM (SELECT * FROM first_result UNION ALL SELECT * FROM again)
"""

KEYED_EVENT_WINDOWS_SQL = """
WITH k AS (SELECT * FROM readings WHERE ts % 2 = 0),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
             ts - ((ts % 10) + 10) % 10 AS ws FROM k)
SELECT (ts % 2)::BIGINT AS key, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       count(*) AS row_count
FROM m WHERE m IS NULL OR m < ws + 10 GROUP BY 1, ws
"""

LATE_RATE_PER_GATEWAY_SQL = _CLASSED.format(where="WHERE ts IS NOT NULL") + """
SELECT gateway_id, make_timestamp(epoch_us(arrival) // 3600000000 * 3600000000) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE class = 'refire') AS refire, count(*) FILTER (WHERE class = 'late') AS late
FROM c GROUP BY 1, 2
"""

GATEWAY_WATERMARK_REPORT_SQL = """
WITH r AS (SELECT * FROM readings WHERE gateway_id IN (SELECT gateway_id FROM gateways)),
per AS (SELECT gateway_id, max(arrival) AS last_arrival, max(ts) AS watermark FROM r GROUP BY 1),
rep AS (
  SELECT g.gateway_id, p.last_arrival, p.watermark,
         p.last_arrival IS NULL OR p.last_arrival < (SELECT max(arrival) FROM r) - INTERVAL 5 SECOND AS is_idle
  FROM gateways g LEFT JOIN per p USING (gateway_id))
SELECT gateway_id, last_arrival, watermark, is_idle,
       CASE WHEN (SELECT count(*) FROM rep WHERE NOT is_idle) > 0
             AND (SELECT count(*) FROM rep WHERE NOT is_idle AND watermark IS NULL) = 0
            THEN (SELECT min(watermark) FROM rep WHERE NOT is_idle) END AS joint_watermark
FROM rep
"""

_ARRIVAL_WINDOWED = "WITH a AS (SELECT *, epoch_us(arrival) // 10000000 * 10000000 AS wus FROM readings)\n"

ARRIVAL_WINDOW_REDUCE_SQL = _ARRIVAL_WINDOWED + """
SELECT make_timestamp(wus) AS window_start, make_timestamp(wus + 10000000) AS window_end,
       first(id ORDER BY seq) AS id, max(arrival) AS last_arrival, sum(vc)::BIGINT AS vc, count(*) AS row_count
FROM a GROUP BY wus
"""

ARRIVAL_WINDOW_SUM_TEXT_SQL = _ARRIVAL_WINDOWED + """
SELECT make_timestamp(wus) AS window_start, make_timestamp(wus + 10000000) AS window_end,
       CAST(coalesce(sum(vc)::BIGINT, 0) AS VARCHAR) AS vc_sum
FROM a GROUP BY wus
"""

ARRIVAL_WINDOW_CONTENTS_SQL = _ARRIVAL_WINDOWED + """
SELECT make_timestamp(wus) AS window_start, make_timestamp(wus + 10000000) AS window_end, count(*) AS row_count,
       list({'seq': seq, 'id': id, 'ts': ts, 'vc': vc} ORDER BY seq) AS rows
FROM a GROUP BY wus
"""

ARRIVAL_WINDOW_AGGREGATE_REPORT_SQL = _ARRIVAL_WINDOWED + """
SELECT make_timestamp(wus) AS window_start, make_timestamp(wus + 10000000) AS window_end, count(*) AS row_count,
       sum(vc)::BIGINT AS vc_sum,
       'window [' || strftime(make_timestamp(wus), '%Y-%m-%d %H:%M:%S.%g') || ', '
         || strftime(make_timestamp(wus + 10000000), '%Y-%m-%d %H:%M:%S.%g') || ') count ' || count(*)
         || ' sum ' || coalesce(CAST(sum(vc)::BIGINT AS VARCHAR), 'null') AS line
FROM a GROUP BY wus
"""

FORMAT_WINDOW_REPORT_SQL = f"""
WITH w AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws FROM readings WHERE ts IS NOT NULL)
SELECT to_timestamp(ws) AS window_start,
       strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S.%g') || ','
       || strftime(make_timestamp((ws + 10) * 1000000), '%Y-%m-%d %H:%M:%S.%g') || ': ' || count(*)
       || ' rows ===> [' || string_agg({_SENSOR_TEXT}, ', ' ORDER BY seq) || ']' AS line
FROM w GROUP BY ws
"""

WINDOW_JOIN_READINGS_ADJUSTMENTS_SQL = """
SELECT r.id, to_timestamp(r.ts - ((r.ts % 10) + 10) % 10) AS window_start, r.seq AS left_seq, r.ts AS left_ts, r.vc,
       a.seq AS right_seq, a.ts AS right_ts, a.v
FROM readings r JOIN adjustments a
  ON r.id = a.id AND r.ts - ((r.ts % 10) + 10) % 10 = a.ts - ((a.ts % 10) + 10) % 10
WHERE r.ts IS NOT NULL AND a.ts IS NOT NULL
"""

INTERVAL_JOIN_WITH_LATE_SIDES_SQL = """
WITH u AS (
  SELECT 0 AS side, seq, id, ts, vc, NULL::INTEGER AS v, arrival FROM readings WHERE ts IS NOT NULL
  UNION ALL SELECT 1, seq, id, ts, NULL::INTEGER, v, arrival FROM adjustments WHERE ts IS NOT NULL),
m AS (
  SELECT *, max(CASE WHEN side = 0 THEN ts END) OVER w AS lmax, max(CASE WHEN side = 1 THEN ts END) OVER w AS rmax
  FROM u WINDOW w AS (ORDER BY arrival, side, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT * FROM m WHERE NOT (lmax IS NOT NULL AND rmax IS NOT NULL AND ts < least(lmax - 3, rmax - 3)))
SELECT l.id, l.seq AS left_seq, l.ts AS left_ts, l.vc, r.seq AS right_seq, r.ts AS right_ts, r.v
FROM k l JOIN k r ON l.side = 0 AND r.side = 1 AND l.id = r.id AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
"""

ADJUSTMENT_EFFECT_SQL = """
WITH r AS (SELECT * FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL),
a AS (SELECT * FROM adjustments WHERE id IS NOT NULL),
x AS (
  SELECT a.seq, a.id, a.ts, a.v,
         (SELECT vc FROM r WHERE r.id = a.id AND r.ts <= a.ts ORDER BY r.ts DESC, r.seq LIMIT 1) AS before_vc,
         (SELECT vc FROM r WHERE r.id = a.id AND r.ts > a.ts AND r.ts <= a.ts + 600 ORDER BY r.ts, r.seq LIMIT 1)
           AS after_vc
  FROM a)
SELECT seq, id, ts, v, before_vc, after_vc, after_vc::BIGINT - before_vc::BIGINT AS change FROM x
"""

KEY_BY_SENSOR_SQL = "SELECT seq, id, ts, vc, gateway_id, arrival, id AS key FROM readings"

LATE_DATA_SIDE_OUTPUT_SQL = _CLASSED.format(where="WHERE ts IS NOT NULL") + """
SELECT seq, id, ts, vc FROM c WHERE class = 'late'
"""

CLEAN_READINGS_REJECTS_SQL = """
WITH t AS (
  SELECT *, lower(regexp_replace(id, '^[\\x00-\\x20\\x{A0}]+|[\\x00-\\x20\\x{A0}]+$', '', 'g')) AS clean_id
  FROM readings)
SELECT seq, CASE WHEN id IS NULL THEN 'null id' WHEN ts IS NULL THEN 'null ts' WHEN vc IS NULL THEN 'null vc'
                 WHEN vc < 0 THEN 'negative vc' ELSE 'empty id' END AS reason,
       id, ts, vc, gateway_id, arrival
FROM t WHERE id IS NULL OR ts IS NULL OR vc IS NULL OR vc < 0 OR clean_id = ''
"""

SENSOR_LEVEL_TREND_SQL = """
SELECT id, CAST(to_timestamp(ts) AS DATE) AS day, count(*) AS n,
       regr_slope(vc::DOUBLE, (ts % 86400)::DOUBLE) * 3600 AS slope_per_hour
FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc >= 0 GROUP BY 1, 2
"""

CURRENT_SENSOR_LEVELS_SQL = """
WITH clean AS (
  SELECT lower(regexp_replace(id, '^[\\x00-\\x20\\x{A0}]+|[\\x00-\\x20\\x{A0}]+$', '', 'g')) AS id, ts, vc, seq, gateway_id, arrival
  FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc >= 0)
SELECT * FROM clean WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
"""

LATE_WINDOW_CORRECTIONS_SQL = _CLASSED.format(where="WHERE ts IS NOT NULL") + """
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       count(*) FILTER (class <> 'late') AS published_rows, sum(vc) FILTER (class <> 'late')::BIGINT AS published_sum,
       count(*) AS full_rows, sum(vc)::BIGINT AS full_sum
FROM c GROUP BY ws HAVING count(*) FILTER (class = 'late') > 0
"""

SITE_DAILY_REPORT_SQL = """
WITH r AS (SELECT r.*, g.site, arrival::DATE AS day FROM readings r JOIN gateways g USING (gateway_id)),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r),
sites AS (SELECT site, count(*) AS gateways FROM gateways GROUP BY site)
SELECT site, day, gateways, gateways - count(DISTINCT gateway_id) AS silent, count(seq) AS rows, count(DISTINCT id) AS sensors,
       count(*) FILTER (vc = -1) AS faults, count(*) FILTER (seq IS NOT NULL AND vc IS NULL) AS missing
FROM sites CROSS JOIN days LEFT JOIN r USING (site, day) GROUP BY site, day, gateways
"""

HOURLY_LEVELS_FILLED_SQL = """
WITH k AS (
  SELECT lower(regexp_replace(id, '^[\\x00-\\x20\\x{A0}]+|[\\x00-\\x20\\x{A0}]+$', '', 'g')) AS id, seq, ts, vc
  FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc >= 0),
span AS (SELECT epoch(min(arrival))::BIGINT // 3600 AS a, epoch(max(arrival))::BIGINT // 3600 AS b FROM readings),
best AS (
  SELECT id, greatest(ts // 3600, a) AS h, max({'ts': ts, 'seq': seq, 'vc': vc}) AS r FROM k, span WHERE id <> '' GROUP BY 1, 2),
grid AS (SELECT id, unnest(range(a, b + 1)) AS h FROM (SELECT DISTINCT id FROM k WHERE id <> ''), span),
f AS (
  SELECT g.id, g.h, last_value(r IGNORE NULLS) OVER (PARTITION BY g.id ORDER BY g.h) AS r FROM grid g LEFT JOIN best USING (id, h))
SELECT id, to_timestamp(h * 3600) AS hour, r.ts AS ts, r.vc AS vc FROM f
"""

READINGS_WITH_VALVE_SETTING_SQL = """
WITH k AS (
  SELECT lower(regexp_replace(id, '^[\\x00-\\x20\\x{A0}]+|[\\x00-\\x20\\x{A0}]+$', '', 'g')) AS id, seq, ts, vc
  FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc >= 0),
c AS (
  SELECT DISTINCT lower(regexp_replace(id, '^[\\x00-\\x20\\x{A0}]+|[\\x00-\\x20\\x{A0}]+$', '', 'g')) AS id, ts, v
  FROM adjustments WHERE id IS NOT NULL AND v IS NOT NULL),
s AS (
  SELECT DISTINCT id, ts, sum(v) OVER w AS setting, count(*) OVER w AS commands FROM c WINDOW w AS (PARTITION BY id ORDER BY ts))
SELECT k.seq, k.id, k.ts, k.vc, coalesce(s.setting, 0)::BIGINT AS setting, coalesce(s.commands, 0) AS commands, s.ts AS last_command
FROM k ASOF LEFT JOIN s ON k.id = s.id AND k.ts >= s.ts WHERE k.id <> ''
"""

WATERMARK_DELAY_CHOICE_SQL = """
WITH m AS (
  SELECT ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM readings WHERE ts IS NOT NULL),
d AS (SELECT greatest(coalesce(m - (ts - ts % 10 + 10) + 1, 0), 0) AS delay, count(*) AS readings FROM m GROUP BY 1)
SELECT delay, readings, (sum(readings) OVER () - sum(readings) OVER (ORDER BY delay))::BIGINT AS missed,
       missed / sum(readings) OVER () AS missed_share
FROM d
"""
