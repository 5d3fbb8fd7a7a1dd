"""Reference SQL (DuckDB dialect) for the click and count-changelog queries.

Statements read views named ``click_records`` and ``count_updates``.
"""

from rillet.functions.numbers import decimal_digit_map

_DIGITS_FROM, _DIGITS_TO = decimal_digit_map()

CLICKS_BY_USER_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS click_count
FROM click_records WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

CLICKS_GLOBAL_SQL = """
SELECT 'total' AS key, CAST(count(*) AS BIGINT) AS click_count
FROM click_records WHERE value IS NOT NULL GROUP BY 1
"""

TO_CLICK_RECORDS_SQL = """
SELECT seq, CASE WHEN key IS NULL OR key = '' THEN 'user1' ELSE key END AS key, 'click' AS value
FROM click_records
"""

TOP_CLICKERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY click_count DESC, key) AS INTEGER) AS rank, key, click_count
FROM (SELECT key, CAST(count(*) AS BIGINT) AS click_count FROM click_records
      WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key)
ORDER BY click_count DESC, key LIMIT 10
"""

PARSED_UPDATES_CTE = f"""
WITH t AS (
  SELECT seq, key, value,
    translate(regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
              '{_DIGITS_FROM}', '{_DIGITS_TO}') AS v
  FROM count_updates
), parsed AS (
  SELECT seq, key, value,
    CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS count
  FROM t
)
"""

PARSE_COUNT_UPDATES_SQL = PARSED_UPDATES_CTE + """
SELECT seq, key, count FROM parsed WHERE key IS NOT NULL AND count IS NOT NULL
"""

REJECTED_COUNT_UPDATES_SQL = PARSED_UPDATES_CTE + """
SELECT seq, key, value,
  CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value'
       ELSE 'not_integer' END AS reason
FROM parsed WHERE key IS NULL OR count IS NULL
"""

LATEST_CTE = PARSED_UPDATES_CTE + """
, latest AS (
  SELECT key, arg_max(count, seq) AS count FROM parsed
  WHERE key IS NOT NULL AND count IS NOT NULL GROUP BY key
)
"""

LATEST_BY_KEY_SQL = LATEST_CTE + "SELECT key, count FROM latest"

TOTAL_CLICKS_SQL = LATEST_CTE + """
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS "totalClicks" FROM latest
"""

COUNT_SNAPSHOT_SQL = LATEST_CTE + """
SELECT CASE WHEN (SELECT count(*) FROM latest) = 1 AND key = 'total' THEN 'totalClicks'
            ELSE key END AS key, count
FROM latest ORDER BY key
"""

COUNT_SNAPSHOT_JSON_SQL = LATEST_CTE + """
, snap AS (
  SELECT CASE WHEN (SELECT count(*) FROM latest) = 1 AND key = 'total' THEN 'totalClicks'
              ELSE key END AS key, count
  FROM latest
)
SELECT '{' || coalesce(string_agg(CAST(to_json(key) AS VARCHAR) || ':' || CAST(count AS VARCHAR), ','
                                  ORDER BY key), '') || '}' AS body
FROM snap
"""

# Final state of the click streams: the last published count per key, as text.
CLICK_STREAM_SQL = """
SELECT key, CAST(count(*) AS VARCHAR) AS value
FROM click_records WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

CLICK_STREAM_GLOBAL_SQL = """
SELECT 'total' AS key, CAST(count(*) AS VARCHAR) AS value
FROM click_records WHERE value IS NOT NULL GROUP BY 1
"""

COUNT_LISTENER_SQL = LATEST_BY_KEY_SQL

# Counts only grow, so the listener's table equals the per-user counts.
CLICK_COUNT_SERVICE_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS count
FROM click_records WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

CLICK_COUNTS_BY_DAY_SQL = """
SELECT key, CAST(ts AS DATE) AS click_date, CAST(count(*) AS BIGINT) AS click_count
FROM click_records WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2
"""

LATE_CLICK_SHARE_SQL = """
WITH seen AS (
  SELECT seq, CAST(ts AS DATE) AS day, epoch_us(ts) AS t,
         max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM click_records
)
SELECT day, CAST(count(*) AS BIGINT) AS record_count,
       CAST(count(*) FILTER (WHERE t < m - 3600000000) AS BIGINT) AS late_count,
       count(*) FILTER (WHERE t < m - 3600000000) / count(*) AS late_share
FROM seen GROUP BY day
"""

# A record belongs to the latest day seen up to it in arrival order.
CLICK_SERVICE_HISTORY_SQL = """
WITH r AS (
  SELECT *, CAST(ts AS DATE) AS day, max(CAST(ts AS DATE)) OVER (ORDER BY seq) AS current_day FROM click_records
), counted AS (
  SELECT key, current_day FROM r WHERE key IS NOT NULL AND value IS NOT NULL
)
SELECT d.day, CAST(count(c.key) AS BIGINT) AS total_clicks, CAST(count(DISTINCT c.key) AS BIGINT) AS users
FROM (SELECT DISTINCT day FROM r) d LEFT JOIN counted c ON c.current_day <= d.day GROUP BY d.day
"""
