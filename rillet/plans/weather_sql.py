"""Reference SQL (DuckDB dialect) for the weather-line queries; reads ``weather_lines``."""

_NUMBER = (
    "[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    "|0[xX]([0-9a-fA-F]+\\.?[0-9a-fA-F]*|\\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?|NaN|Infinity)"
)
_TRIM = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'"

PARSED_WEATHER_CTE = f"""
WITH f AS (
  SELECT seq, key, value, string_split(regexp_replace(value, ',+$', ''), ',') AS parts
  FROM weather_lines
), t AS (
  SELECT seq, key, value, len(parts) AS n,
    regexp_replace(parts[1], {_TRIM}) AS station,
    regexp_replace(parts[2], {_TRIM}) AS t_text,
    regexp_replace(parts[3], {_TRIM}) AS h_text
  FROM f
), parsed AS (
  SELECT seq, key, value, station,
    TRY_CAST(regexp_replace(t_text, '[fFdD]$', '') AS DOUBLE) AS temperature,
    TRY_CAST(regexp_replace(h_text, '[fFdD]$', '') AS DOUBLE) AS humidity,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN n <> 3 THEN 'field_count'
         WHEN NOT regexp_full_match(t_text, '{_NUMBER}') OR NOT regexp_full_match(h_text, '{_NUMBER}')
           THEN 'bad_number'
         WHEN station = '' THEN 'empty_station'
    END AS reason
  FROM t
), good AS (
  SELECT seq, station, temperature, humidity FROM parsed WHERE reason IS NULL
)
"""

PARSE_WEATHER_SQL = PARSED_WEATHER_CTE + "SELECT * FROM good"

REJECTED_WEATHER_LINES_SQL = PARSED_WEATHER_CTE + (
    "SELECT seq, key, value, reason FROM parsed WHERE reason IS NOT NULL"
)

WEATHER_REJECT_COUNTS_SQL = PARSED_WEATHER_CTE + """
SELECT coalesce(reason, 'parsed') AS outcome, CAST(count(*) AS BIGINT) AS line_count
FROM parsed GROUP BY 1
"""

HOT_READINGS_SQL = PARSED_WEATHER_CTE + "SELECT * FROM good WHERE temperature > 30.0 AND NOT isnan(temperature)"

READINGS_IN_FAHRENHEIT_SQL = PARSED_WEATHER_CTE + """
SELECT seq, station, temperature * 9.0 / 5.0 + 32.0 AS temperature_f, humidity FROM good
"""

STATION_AVERAGES_SQL = PARSED_WEATHER_CTE + """
SELECT station, CAST(count(*) AS BIGINT) AS reading_count,
       avg(temperature * 9.0 / 5.0 + 32.0) AS avg_temperature_f, avg(humidity) AS avg_humidity
FROM good WHERE temperature > 30.0 AND NOT isnan(temperature) GROUP BY station
"""

# Running averages as published: sums folded in seq order, then one decimal,
# half up on the shortest decimal text of the double.
_ONE_DECIMAL = """CASE WHEN isnan({x}) THEN 'NaN'
     WHEN isinf({x}) THEN CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END
     ELSE CAST(CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,17)), 1) AS DECIMAL(38,1)) AS VARCHAR)
END"""

WEATHER_STREAM_SQL = PARSED_WEATHER_CTE + f"""
, sums AS (
  SELECT station, count(*) AS n,
    list_reduce(list(temperature * 9.0 / 5.0 + 32.0 ORDER BY seq), lambda a, b: a + b) AS sum_t,
    list_reduce(list(humidity ORDER BY seq), lambda a, b: a + b) AS sum_h
  FROM good WHERE temperature > 30.0 AND NOT isnan(temperature) GROUP BY station
)
SELECT station AS key,
  'Temperature moyenne = ' || {_ONE_DECIMAL.format(x="(sum_t / n)")}
  || ' F, Humidite moyenne = ' || {_ONE_DECIMAL.format(x="(sum_h / n)")} || ' %' AS value
FROM sums
"""
