"""Reference SQL (DuckDB dialect) for the jobs in :mod:`rivulet.plans.schedules`."""

_ITEMS = "sid, uid, title, completed"

SCHEDULE_CRITERIA_SELECT_SQL = f"""
SELECT {_ITEMS} FROM schedules WHERE (uid = 2 AND title LIKE 'check%') OR completed IS NULL
"""

CRITERIA_NULL_CHECKS_SQL = f"SELECT {_ITEMS} FROM schedules WHERE uid IS NOT NULL AND title IS NULL"

CRITERIA_COMPARE_SQL = f"SELECT {_ITEMS} FROM schedules WHERE completed <> 1 AND title >= 'p'"

CRITERIA_IN_LIST_SQL = f"SELECT {_ITEMS} FROM schedules WHERE completed IN (0, 2) AND uid NOT IN (1, 2, 3)"

CRITERIA_BETWEEN_SQL = f"""
SELECT {_ITEMS} FROM schedules WHERE sid BETWEEN 1000 AND 1999 AND uid NOT BETWEEN 1 AND 10
"""

CRITERIA_LIKE_SQL = f"SELECT {_ITEMS} FROM schedules WHERE title LIKE '%pump%' AND title NOT LIKE '%(urgent)%'"

LOOKUP_SCHEDULES_BY_KEY_SQL = f"""
SELECT {_ITEMS} FROM schedules WHERE sid IN (SELECT sid FROM schedule_changes WHERE sid IS NOT NULL)
"""

COUNT_MATCHING_SCHEDULES_SQL = "SELECT count(*) AS n FROM schedules WHERE completed = 0"

SELECT_DISTINCT_SCHEDULES_SQL = "SELECT DISTINCT uid, completed FROM schedules"

ORDER_SCHEDULES_SQL = f"""
SELECT row_number() OVER (ORDER BY uid ASC NULLS FIRST, sid DESC) AS pos, {_ITEMS} FROM schedules
"""

_INSERT_TEMPLATE = """
WITH n AS (
  SELECT seq, coalesce(sid, (SELECT max(sid) FROM schedules)
                       + sum(CASE WHEN sid IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING))
           AS sid, uid, title, completed
  FROM schedule_changes WHERE op = '{op}'),
ok AS (
  SELECT * FROM n
  WHERE sid NOT IN (SELECT sid FROM schedules)
    AND seq = (SELECT min(seq) FROM n AS m WHERE m.sid = n.sid))
SELECT sid, uid, title, completed FROM schedules
UNION ALL SELECT sid, uid, title, completed FROM ok
"""

INSERT_SCHEDULES_SQL = _INSERT_TEMPLATE.format(op="insert")

INSERT_SCHEDULES_SELECTIVE_SQL = _INSERT_TEMPLATE.format(op="insert_selective")

UPDATE_SCHEDULES_BY_KEY_SQL = """
WITH c AS (
  SELECT sid, arg_max(struct_pack(uid := uid, title := title, completed := completed), seq) AS v
  FROM schedule_changes WHERE op = 'update' AND sid IS NOT NULL GROUP BY sid)
SELECT s.sid, CASE WHEN c.sid IS NULL THEN s.uid ELSE c.v.uid END AS uid,
       CASE WHEN c.sid IS NULL THEN s.title ELSE c.v.title END AS title,
       CASE WHEN c.sid IS NULL THEN s.completed ELSE c.v.completed END AS completed
FROM schedules s LEFT JOIN c USING (sid)
"""

UPDATE_SCHEDULES_BY_KEY_SELECTIVE_SQL = """
WITH c AS (
  SELECT sid,
         arg_max(uid, seq) FILTER (WHERE uid IS NOT NULL) AS uid,
         arg_max(title, seq) FILTER (WHERE title IS NOT NULL) AS title,
         arg_max(completed, seq) FILTER (WHERE completed IS NOT NULL) AS completed
  FROM schedule_changes WHERE op = 'update_selective' AND sid IS NOT NULL GROUP BY sid)
SELECT s.sid, coalesce(c.uid, s.uid) AS uid, coalesce(c.title, s.title) AS title,
       coalesce(c.completed, s.completed) AS completed
FROM schedules s LEFT JOIN c USING (sid)
"""

UPDATE_SCHEDULES_WHERE_SQL = """
SELECT sid, uid, CASE WHEN completed = 2 THEN NULL ELSE title END AS title,
       CASE WHEN completed = 2 THEN 0 ELSE completed END AS completed
FROM schedules
"""

UPDATE_SCHEDULES_WHERE_SELECTIVE_SQL = """
SELECT sid, uid, title, CASE WHEN title LIKE 'pay %' AND completed = 0 THEN 1 ELSE completed END AS completed
FROM schedules
"""

DELETE_SCHEDULES_BY_KEY_SQL = f"""
SELECT {_ITEMS} FROM schedules
WHERE sid NOT IN (SELECT sid FROM schedule_changes WHERE op = 'delete' AND sid IS NOT NULL)
"""

DELETE_SCHEDULES_WHERE_SQL = f"SELECT {_ITEMS} FROM schedules WHERE completed IS DISTINCT FROM 1"

TRIM_STRING_COLUMNS_SQL = """
SELECT sid, uid, regexp_replace(title, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS title, completed FROM schedules
"""

ORPHAN_SCHEDULES_SQL = f"""
SELECT {_ITEMS} FROM schedules WHERE uid IS NOT NULL AND uid NOT IN (SELECT uid FROM accounts)
"""

SCHEDULE_COMPLETION_BY_USER_SQL = """
SELECT a.uid, a.username, count(s.sid) AS items, count(s.sid) FILTER (WHERE s.completed = 1) AS done,
       count(s.sid) FILTER (WHERE s.completed = 0) AS open,
       count(s.sid) FILTER (WHERE s.completed IS NULL OR s.completed NOT IN (0, 1)) AS other
FROM accounts a LEFT JOIN schedules s ON s.uid = a.uid GROUP BY a.uid, a.username
"""

UNBOUNDED_KEYED_JOIN_SQL = """
SELECT a.uid, a.username, s.sid, s.title, s.completed FROM accounts a JOIN schedules s ON s.uid = a.uid
"""

SCHEDULE_CHANGES_PER_ITEM_SQL = """
SELECT sid,
       count(*) FILTER (WHERE op IN ('insert', 'insert_selective')) AS inserts,
       count(*) FILTER (WHERE op IN ('update', 'update_selective')) AS updates,
       count(*) FILTER (WHERE op = 'delete') AS deletes,
       count(*) FILTER (WHERE op IS NULL OR op NOT IN ('insert', 'insert_selective', 'update', 'update_selective',
                                                      'delete')) AS unknown,
       max(changed_at) AS last_changed
FROM schedule_changes WHERE sid IS NOT NULL GROUP BY sid
"""

CRITERIA_IGNORING_CASE_SQL = f"SELECT {_ITEMS} FROM schedules WHERE title ILIKE '%pump%'"
