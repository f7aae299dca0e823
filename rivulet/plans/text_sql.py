"""Reference SQL (DuckDB dialect) for the jobs in :mod:`rivulet.plans.text`."""

# Tokens of every non-null line: empty line -> one empty token, spaces only -> none,
# otherwise trailing spaces dropped and split on single spaces.
_TOKENS = """
WITH l AS (
  SELECT seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines WHERE value IS NOT NULL),
t AS (SELECT seq, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS token FROM l)
"""

TOKENIZE_LINES_SQL = _TOKENS + "SELECT seq, pos::INTEGER AS pos, token FROM t"

SPLIT_CHARACTERS_SQL = """
WITH l AS (SELECT seq, regexp_extract_all(value, '(?s)(.)', 1) AS chars FROM text_lines WHERE value IS NOT NULL)
SELECT seq, (generate_subscripts(chars, 1) - 1)::INTEGER AS pos, unnest(chars) AS ch FROM l
"""

WORD_COUNT_SQL = _TOKENS + "SELECT token AS word, count(*) AS count FROM t GROUP BY 1"

TOP_WORDS_SQL = _TOKENS + """
, c AS (SELECT token AS word, count(*) AS count FROM t WHERE token <> '' GROUP BY 1)
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 100
"""

HEAVY_HITTER_WORDS_SQL = _TOKENS + """
, c AS (SELECT token AS word, count(*) AS count FROM t WHERE token <> '' GROUP BY 1)
SELECT word, count FROM c WHERE count >= (SELECT sum(count) FROM c)::DOUBLE * 0.001
"""

# Text files written from the non-null lines read back as the same multiset of lines.
READ_TEXT_SOURCE_SQL = "SELECT value FROM text_lines WHERE value IS NOT NULL"
