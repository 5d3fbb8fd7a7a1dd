"""Reference SQL (DuckDB dialect) for the sensor queries; reads ``sensor_readings``."""

SENSOR_STATS_SQL = """
SELECT capteur, avg(valeur) AS moyenne_valeur, min(valeur) AS valeur_min,
       max(valeur) AS valeur_max, CAST(count(*) AS BIGINT) AS nombre_mesures
FROM sensor_readings GROUP BY capteur
"""

SENSOR_ALERTS_SQL = """
SELECT id, timestamp, capteur, valeur, unite FROM sensor_readings WHERE valeur > 35.0
"""

SENSOR_ALERT_COUNTS_SQL = """
SELECT capteur, CAST(count(*) AS BIGINT) AS alert_count,
       min(timestamp) AS first_alert, max(timestamp) AS last_alert
FROM sensor_readings WHERE valeur > 35.0 GROUP BY capteur
"""

# Running statistics recomputed from the raw rows of files 0..b for every batch b.
SENSOR_STATS_BY_BATCH_FROM_ROWS_SQL = """
WITH files AS (
  SELECT source_file, CAST(row_number() OVER (ORDER BY source_file) - 1 AS BIGINT) AS batch_id
  FROM (SELECT DISTINCT source_file FROM sensor_readings)
), r AS (
  SELECT s.*, f.batch_id FROM sensor_readings s JOIN files f USING (source_file)
), sensors AS (
  SELECT capteur, min(batch_id) AS first FROM r GROUP BY capteur
), grid AS (
  SELECT s.capteur, f.batch_id FROM sensors s JOIN files f ON f.batch_id >= s.first
)
SELECT g.batch_id, g.capteur,
  (SELECT avg(valeur) FROM r WHERE r.capteur IS NOT DISTINCT FROM g.capteur AND r.batch_id <= g.batch_id)
    AS moyenne_valeur,
  (SELECT min(valeur) FROM r WHERE r.capteur IS NOT DISTINCT FROM g.capteur AND r.batch_id <= g.batch_id)
    AS valeur_min,
  (SELECT max(valeur) FROM r WHERE r.capteur IS NOT DISTINCT FROM g.capteur AND r.batch_id <= g.batch_id)
    AS valeur_max,
  (SELECT CAST(count(*) AS BIGINT) FROM r
     WHERE r.capteur IS NOT DISTINCT FROM g.capteur AND r.batch_id <= g.batch_id) AS nombre_mesures
FROM grid g
"""

SENSOR_READINGS_PER_FILE_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS reading_count,
       CAST(count(*) FILTER (WHERE valeur IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE valeur > 35.0) AS BIGINT) AS alert_count,
       CAST(count(DISTINCT capteur) AS BIGINT) AS sensor_count
FROM sensor_readings GROUP BY source_file
"""

# Running statistics as the stream accumulates them: per-file partial sums added
# file after file (the same floating-point order as the running aggregate).
SENSOR_STATS_BY_BATCH_SQL = """
WITH files AS (
  SELECT source_file, CAST(row_number() OVER (ORDER BY source_file) - 1 AS BIGINT) AS batch_id
  FROM (SELECT DISTINCT source_file FROM sensor_readings)
), partial AS (
  SELECT f.batch_id, s.capteur, sum(s.valeur) AS s, count(s.valeur) AS n, min(s.valeur) AS lo,
         max(s.valeur) AS hi, count(*) AS rows
  FROM sensor_readings s JOIN files f USING (source_file) GROUP BY 1, 2
), running AS (
  SELECT capteur, batch_id,
    coalesce(lead(batch_id) OVER w - 1, (SELECT max(batch_id) FROM files)) AS until,
    sum(s) OVER r AS total, sum(n) OVER r AS cnt, min(lo) OVER r AS lo, max(hi) OVER r AS hi,
    sum(rows) OVER r AS rows
  FROM partial
  WINDOW w AS (PARTITION BY capteur ORDER BY batch_id),
         r AS (PARTITION BY capteur ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT CAST(b.batch_id AS BIGINT) AS batch_id, capteur,
       CASE WHEN cnt > 0 THEN total / cnt END AS moyenne_valeur, lo AS valeur_min, hi AS valeur_max,
       CAST(rows AS BIGINT) AS nombre_mesures
FROM running, LATERAL (SELECT unnest(range(running.batch_id, running.until + 1)) AS batch_id) b
"""

SENSOR_UNIT_MISMATCH_SQL = """
WITH k AS (
  SELECT *, split_part(capteur, '_', 2) AS kind FROM sensor_readings
), e AS (
  SELECT *, CASE kind WHEN 'TEMP' THEN ['C', '°C'] WHEN 'HUM' THEN ['%'] WHEN 'PRES' THEN ['hPa']
                      WHEN 'CO2' THEN ['ppm'] END AS expected FROM k
)
SELECT id, timestamp, capteur, valeur, unite, source_file, kind,
       array_to_string(expected, '|') AS expected_units
FROM e WHERE expected IS NOT NULL AND (unite IS NULL OR NOT list_contains(expected, unite))
"""

SENSOR_GAPS_SQL = """
WITH t AS (
  SELECT capteur, epoch_us(timestamp) AS t FROM sensor_readings WHERE timestamp IS NOT NULL
), g AS (
  SELECT capteur, t - lag(t) OVER (PARTITION BY capteur ORDER BY t) AS gap FROM t
)
SELECT capteur, CAST(count(*) AS BIGINT) AS reading_count, max(gap) / 1000000.0 AS max_gap_seconds
FROM g GROUP BY capteur
"""

SENSOR_HOURLY_PROFILE_SQL = """
SELECT split_part(capteur, '_', 2) AS kind, CAST(hour(timestamp) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS reading_count, avg(valeur) AS mean_value,
       min(valeur) AS min_value, max(valeur) AS max_value
FROM sensor_readings GROUP BY 1, 2
"""

# An episode's alert times share the number of quiet times before them.
SENSOR_ALERT_EPISODES_SQL = """
WITH times AS (
  SELECT capteur, timestamp AS t, count(*) FILTER (WHERE valeur > 35.0) AS alerts, max(valeur) AS peak
  FROM sensor_readings WHERE timestamp IS NOT NULL AND valeur IS NOT NULL GROUP BY ALL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE alerts = 0) OVER (PARTITION BY capteur ORDER BY t) AS episode FROM times
)
SELECT capteur, min(t) AS first_alert, max(t) AS last_alert, CAST(sum(alerts) AS BIGINT) AS alert_count,
       max(peak) AS valeur_max
FROM numbered WHERE alerts > 0 GROUP BY capteur, episode
"""

SENSOR_DRIFT_SQL = """
WITH r AS (
  SELECT capteur, "timestamp" AS t, valeur FROM sensor_readings
  WHERE "timestamp" IS NOT NULL AND valeur IS NOT NULL AND isfinite(valeur)
), s AS (
  SELECT *, sign(valeur - median(valeur) OVER (PARTITION BY capteur)) AS score FROM r
), c AS (
  SELECT *, sum(score) OVER (PARTITION BY capteur ORDER BY t) AS running FROM s
), x AS (
  SELECT capteur, t AS shift_time, running AS shift_score FROM c
  QUALIFY row_number() OVER (PARTITION BY capteur ORDER BY abs(running) DESC, t) = 1
)
SELECT r.capteur, count(*) AS readings, shift_time, CAST(shift_score AS BIGINT) AS shift_score,
  abs(shift_score) > 1.358 * sqrt(count(*)) AS drifted,
  median(valeur) FILTER (t <= shift_time) AS median_before, median(valeur) FILTER (t > shift_time) AS median_after
FROM r JOIN x ON r.capteur IS NOT DISTINCT FROM x.capteur GROUP BY r.capteur, shift_time, shift_score
"""
