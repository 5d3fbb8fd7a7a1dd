"""Reference SQL (DuckDB dialect) for the rental queries, used to cross-check them.

Each statement reads a view named ``rentals`` over the raw export.  Money is
summed as DECIMAL and rounded in DECIMAL so that both engines give the same
double; hours are cast to INTEGER.
"""

TYPED_RENTALS_CTE = r"""
WITH trimmed AS (
  SELECT *,
    regexp_replace(rental_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_id,
    regexp_replace(age, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_age,
    regexp_replace(duration_minutes, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dur,
    regexp_replace(price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_price
  FROM rentals
), typed_all AS (
  SELECT
    rental_id AS raw_rental_id, age AS raw_age, duration_minutes AS raw_duration_minutes,
    price AS raw_price, start_time AS raw_start_time, end_time AS raw_end_time,
    CASE WHEN regexp_full_match(t_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(t_id, '^([+-]?)([0-9]*)(\.[0-9]*)?$', '\10\2') AS INTEGER) END AS rental_id,
    CASE WHEN regexp_full_match(t_age, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(t_age, '^([+-]?)([0-9]*)(\.[0-9]*)?$', '\10\2') AS INTEGER) END AS age,
    gender, start_station, end_station,
    CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(start_time, '%Y-%m-%d %H:%M:%S') END AS start_time,
    CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(end_time, '%Y-%m-%d %H:%M:%S') END AS end_time,
    CASE WHEN regexp_full_match(t_dur, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(t_dur, '^([+-]?)([0-9]*)(\.[0-9]*)?$', '\10\2') AS INTEGER) END AS duration_minutes,
    CASE WHEN regexp_full_match(t_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(t_price AS DOUBLE) END AS price,
    bike_id
  FROM trimmed
), typed AS (
  SELECT rental_id, age, gender, start_station, end_station, start_time, end_time,
         duration_minutes, price, bike_id
  FROM typed_all
)
"""

AGE_BAND_SQL = """CASE WHEN age BETWEEN 18 AND 30 THEN '18-30'
     WHEN age BETWEEN 31 AND 40 THEN '31-40'
     WHEN age BETWEEN 41 AND 50 THEN '41-50'
     WHEN age >= 51 THEN '51+'
     ELSE 'Hors plage' END"""


def _typed(select: str) -> str:
    return TYPED_RENTALS_CTE + select


RENTALS_LOAD_SQL = _typed("SELECT * FROM typed")

RENTAL_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rental_count FROM rentals"

TOTAL_REVENUE_SQL = _typed(
    "SELECT CAST(round(sum(CAST(price AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_revenue FROM typed"
)

LONG_RENTALS_SQL = _typed(
    "SELECT * FROM typed WHERE duration_minutes > 30 ORDER BY duration_minutes DESC, rental_id"
)

RENTALS_FROM_STATION_SQL = _typed(
    "SELECT * FROM typed WHERE start_station = 'Station A' ORDER BY start_time"
)

RENTALS_BY_STATION_SQL = """
SELECT start_station, CAST(count(*) AS BIGINT) AS rental_count
FROM rentals GROUP BY start_station ORDER BY rental_count DESC, start_station NULLS FIRST
"""

AVG_DURATION_BY_STATION_SQL = _typed("""
SELECT start_station,
       CAST(round(CAST(avg(duration_minutes) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_duration_minutes
FROM typed GROUP BY start_station
""")

TOP_STATION_SQL = """
SELECT start_station, CAST(count(*) AS BIGINT) AS rental_count
FROM rentals GROUP BY start_station
ORDER BY rental_count DESC, start_station NULLS FIRST LIMIT 1
"""

RENTAL_START_HOURS_SQL = _typed(
    "SELECT rental_id, start_time, CAST(hour(start_time) AS INTEGER) AS start_hour FROM typed"
)

RENTALS_BY_HOUR_SQL = _typed("""
SELECT CAST(hour(start_time) AS INTEGER) AS start_hour, CAST(count(*) AS BIGINT) AS rental_count
FROM typed GROUP BY 1
""")

TOP_MORNING_STATION_SQL = _typed("""
SELECT start_station, CAST(count(*) AS BIGINT) AS rental_count
FROM typed WHERE hour(start_time) BETWEEN 7 AND 12
GROUP BY start_station ORDER BY rental_count DESC, start_station NULLS FIRST LIMIT 1
""")

AVERAGE_AGE_SQL = _typed(
    "SELECT CAST(round(CAST(avg(age) AS DECIMAL(38,10)), 2) AS DOUBLE) AS average_age FROM typed"
)

RENTALS_BY_GENDER_SQL = """
SELECT gender, CAST(count(*) AS BIGINT) AS rental_count FROM rentals GROUP BY gender
"""

RENTALS_BY_AGE_GROUP_SQL = _typed(f"""
SELECT {AGE_BAND_SQL} AS age_group, CAST(count(*) AS BIGINT) AS rental_count
FROM typed GROUP BY 1
""")

STATION_HOUR_COUNTS_SQL = _typed("""
SELECT start_station, CAST(hour(start_time) AS INTEGER) AS start_hour,
       CAST(count(*) AS BIGINT) AS rental_count
FROM typed GROUP BY 1, 2
""")

REVENUE_BY_STATION_SQL = _typed("""
SELECT start_station, CAST(count(*) AS BIGINT) AS rental_count,
       CAST(round(sum(CAST(price AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue
FROM typed GROUP BY 1
""")

RENTALS_DAILY_SQL = _typed("""
SELECT CAST(start_time AS DATE) AS rental_date, CAST(count(*) AS BIGINT) AS rental_count,
       CAST(round(sum(CAST(price AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue,
       CAST(round(CAST(avg(duration_minutes) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_duration_minutes
FROM typed GROUP BY 1
""")

AGE_GROUP_BY_GENDER_SQL = _typed(f"""
SELECT gender, {AGE_BAND_SQL} AS age_group, CAST(count(*) AS BIGINT) AS rental_count
FROM typed GROUP BY 1, 2
""")

RENTALS_TYPING_REJECTS_SQL = _typed("""
SELECT 'rental_id' AS column_name, CAST(count(raw_rental_id) AS BIGINT) AS raw_present,
       CAST(count(raw_rental_id) - count(rental_id) AS BIGINT) AS rejected FROM typed_all
UNION ALL SELECT 'age', count(raw_age), count(raw_age) - count(age) FROM typed_all
UNION ALL SELECT 'duration_minutes', count(raw_duration_minutes),
       count(raw_duration_minutes) - count(duration_minutes) FROM typed_all
UNION ALL SELECT 'price', count(raw_price), count(raw_price) - count(price) FROM typed_all
UNION ALL SELECT 'start_time', count(raw_start_time), count(raw_start_time) - count(start_time) FROM typed_all
UNION ALL SELECT 'end_time', count(raw_end_time), count(raw_end_time) - count(end_time) FROM typed_all
""")

RENTALS_BY_STATION_STREAM_SQL = """
SELECT start_station, CAST(count(*) AS BIGINT) AS rental_count FROM rentals GROUP BY start_station
"""

RENTALS_BY_END_STATION_SQL = _typed("""
SELECT end_station, CAST(count(*) AS BIGINT) AS rental_count,
       CAST(round(CAST(avg(duration_minutes) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_duration_minutes
FROM typed GROUP BY end_station
""")

STATION_FLOWS_SQL = _typed("""
SELECT start_station, end_station, CAST(count(*) AS BIGINT) AS rental_count,
       CAST(round(CAST(avg(duration_minutes) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_duration_minutes,
       CAST(round(sum(CAST(price AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue
FROM typed GROUP BY start_station, end_station
""")

WEEKLY_STATION_REVENUE_SQL = _typed("""
SELECT start_station, CAST(date_trunc('week', start_time) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS rental_count,
       CAST(round(sum(CAST(price AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue
FROM typed GROUP BY 1, 2
""")

STATION_BALANCE_SQL = _typed("""
, moves AS (
  SELECT start_station AS station, CAST(start_time AS DATE) AS day, 1 AS dep, 0 AS arr FROM typed
  UNION ALL
  SELECT end_station, CAST(end_time AS DATE), 0, 1 FROM typed
)
SELECT station, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS balance
FROM moves GROUP BY station, day
""")

BIKE_IDLE_TIME_SQL = _typed("""
, ordered AS (
  SELECT bike_id, epoch_us(start_time) - max(epoch_us(end_time)) OVER (
           PARTITION BY bike_id ORDER BY start_time, end_time NULLS FIRST, rental_id NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS idle
  FROM typed WHERE start_time IS NOT NULL
)
SELECT bike_id, CAST(count(*) AS BIGINT) AS rental_count, max(idle) FILTER (idle >= 0) / 60000000.0 AS max_idle_minutes
FROM ordered GROUP BY bike_id
""")

RENTALS_RECONCILE_SQL = _typed("""
, merged AS (
  SELECT *, CAST(count(*) AS BIGINT) AS copies FROM typed GROUP BY ALL
)
SELECT *, CASE WHEN rental_id IS NULL THEN 'no_id'
               WHEN count(*) OVER (PARTITION BY rental_id) > 1 THEN 'conflict' ELSE 'clean' END AS status
FROM merged
""")

STATION_DWELL_SQL = _typed("""
, returned AS (
  SELECT end_station, bike_id, end_time FROM typed
  WHERE bike_id IS NOT NULL AND end_time IS NOT NULL AND (start_time IS NULL OR start_time < end_time)
), stays AS (
  SELECT r.end_station, epoch_us(s.start_time) - epoch_us(r.end_time) AS stay
  FROM returned r ASOF JOIN (SELECT DISTINCT bike_id, start_time FROM typed WHERE start_time IS NOT NULL) s
    ON r.bike_id = s.bike_id AND r.end_time <= s.start_time
)
SELECT end_station, CAST(count(*) AS BIGINT) AS stays, median(stay) / 60000000.0 AS median_dwell_minutes
FROM stays GROUP BY end_station
""")
