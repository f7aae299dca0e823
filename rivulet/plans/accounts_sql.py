"""Reference SQL (DuckDB dialect) for the jobs in :mod:`rivulet.plans.accounts` that SQL states plainly."""

ACCOUNT_QUALITY_REPORT_SQL = """
WITH rep AS (SELECT username FROM accounts GROUP BY username HAVING count(*) > 1)
SELECT uid, 'pwd_null' AS rule FROM accounts WHERE user_pwd IS NULL
UNION ALL SELECT uid, 'pwd_format' FROM accounts
  WHERE user_pwd IS NOT NULL AND NOT regexp_full_match(user_pwd, '[0-9a-f]{32}')
UNION ALL SELECT uid, 'name_padded' FROM accounts
  WHERE regexp_matches(username, '^[\\x00-\\x20]') OR regexp_matches(username, '[\\x00-\\x20]$')
UNION ALL SELECT uid, 'name_repeated' FROM accounts WHERE username IN (SELECT username FROM rep)
"""

DUPLICATE_USERNAMES_SQL = """
SELECT lower(regexp_replace(username, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS name_key,
       count(*) AS accounts, min(uid) AS first_uid, count(DISTINCT username) AS spellings
FROM accounts GROUP BY 1 HAVING count(*) >= 2
"""

DIGEST_ACCOUNT_NAMES_SQL = "SELECT uid, md5(username) AS username, user_pwd FROM accounts"

USERNAME_CHECKS_SQL = """
SELECT seq, CASE WHEN username_param IN (SELECT username FROM accounts) THEN 505 ELSE 200 END AS code,
       CASE WHEN username_param IN (SELECT username FROM accounts) THEN 'userNameUsed' ELSE 'success' END AS message
FROM requests WHERE action = 'checkUsernameUsed' AND username_param IS NOT NULL
"""

DECODE_REQUEST_BODIES_SQL = """
WITH r AS (
  SELECT seq, body, coalesce(json_valid(body), false) AS ok FROM requests WHERE action IN ('login', 'regist')),
v AS (SELECT seq, body, json_type(body) AS kind FROM r WHERE ok),
o AS (
  SELECT seq, json_keys(body) AS keys, json_type(body, '$.uid') AS t_uid, json_type(body, '$.username') AS t_name,
         json_type(body, '$.userPwd') AS t_pwd, json_extract_string(body, '$.username') AS username,
         json_extract_string(body, '$.userPwd') AS user_pwd
  FROM v WHERE kind = 'OBJECT'),
c AS (
  SELECT r.seq, v.kind, o.*, CASE
    WHEN r.body IS NULL THEN 'null body'
    WHEN NOT r.ok THEN 'not valid JSON'
    WHEN v.kind <> 'OBJECT' THEN 'not a JSON object'
    WHEN len(list_filter(o.keys, lambda k: k NOT IN ('uid', 'username', 'userPwd'))) > 0 THEN 'unknown field'
    WHEN coalesce(o.t_uid NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
      OR coalesce(o.t_name NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
      OR coalesce(o.t_pwd NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
      THEN 'field is neither a string nor a number'
    WHEN o.t_name IS NULL OR o.t_name = 'NULL' THEN 'missing username'
    WHEN o.t_pwd IS NULL OR o.t_pwd = 'NULL' THEN 'missing userPwd'
  END AS reason
  FROM r LEFT JOIN v USING (seq) LEFT JOIN o USING (seq))
SELECT seq, reason IS NOT NULL AS rejected, CASE WHEN reason IS NULL THEN username END AS username,
       CASE WHEN reason IS NULL THEN user_pwd END AS user_pwd, reason
FROM c
"""

MERGE_SHARED_LOGINS_SQL = """
WITH owner AS (SELECT uid, min(uid) OVER (PARTITION BY username) AS kept FROM accounts)
SELECT s.sid, coalesce(o.kept, s.uid) AS uid, s.title, s.completed FROM schedules s LEFT JOIN owner o ON s.uid = o.uid
"""
