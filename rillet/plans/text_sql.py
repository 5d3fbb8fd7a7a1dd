"""Reference SQL (DuckDB dialect) for the message queries; reads a view ``messages``.

DuckDB upper-cases 'ß' to 'ẞ' and keeps ligatures, so those are spelled out
first; Java white space is listed explicitly (RE2 has no class subtraction).
"""

# Upper-case expansions that a full Unicode mapping applies and DuckDB does not.
EXPANSIONS = [("ß", "SS"), ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"), ("ﬃ", "FFI"), ("ﬄ", "FFL"),
               ("ﬅ", "ST"), ("ﬆ", "ST")]

_expanded = "v1"
for _src, _dst in EXPANSIONS:
    _expanded = f"replace({_expanded}, '{_src}', '{_dst}')"

# Java white space: U+0009-U+000D, U+001C-U+001F, space separators except the
# no-break ones (U+00A0, U+2007, U+202F), and the line and paragraph separators.
JAVA_WHITESPACE = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{205F}\\x{3000}]"
)

CLEANED_CTE = f"""
WITH c0 AS (
  SELECT seq, key,
    regexp_replace(regexp_replace(coalesce(value, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                   '[\\x09-\\x0d ]+', ' ', 'g') AS v1
  FROM messages
), cleaned AS (
  SELECT seq, key, upper({_expanded}) AS value FROM c0
), validated AS (
  SELECT seq, key, value,
    CASE WHEN regexp_full_match(value, '{JAVA_WHITESPACE}*') THEN 'blank'
         WHEN length(value) + length(regexp_replace(value, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) > 100
           THEN 'too_long'
         WHEN contains(value, 'HACK') OR contains(value, 'SPAM') OR contains(value, 'XXX')
           THEN 'forbidden'
    END AS reason
  FROM cleaned
)
"""

NORMALIZE_MESSAGES_SQL = CLEANED_CTE + "SELECT seq, key, value FROM cleaned"

VALIDATE_MESSAGES_SQL = CLEANED_CTE + "SELECT seq, key, value, reason FROM validated"

CLEAN_MESSAGES_SQL = CLEANED_CTE + "SELECT seq, key, value FROM validated WHERE reason IS NULL"

DEAD_LETTER_MESSAGES_SQL = CLEANED_CTE + (
    "SELECT seq, key, value, reason FROM validated WHERE reason IS NOT NULL"
)

MESSAGE_OUTCOME_COUNTS_SQL = CLEANED_CTE + """
SELECT coalesce(reason, 'valid') AS outcome, CAST(count(*) AS BIGINT) AS record_count
FROM validated GROUP BY 1
"""

SCREEN_WITH_BLOCKLIST_SQL = CLEANED_CTE.replace("WITH c0 AS", """WITH w0 AS (
  SELECT regexp_replace(regexp_replace(word, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                        '[\\x09-\\x0d ]+', ' ', 'g') AS v1
  FROM forbidden_words
), words AS (
  SELECT DISTINCT upper(""" + _expanded + """) AS word FROM w0
), c0 AS""", 1) + """
SELECT seq, key, value,
  EXISTS (SELECT 1 FROM words WHERE word <> '' AND contains(cleaned.value, word)) AS blocked
FROM cleaned
"""

CLEAN_TEXT_STREAM_SQL = CLEANED_CTE + """
SELECT seq, key, value, CASE WHEN reason IS NULL THEN 'clean' ELSE 'dead_letter' END AS output, reason
FROM validated
"""

MESSAGE_KEY_OUTCOMES_SQL = CLEANED_CTE + """
SELECT key, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS clean_count,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS dead_letter_count
FROM validated GROUP BY key
"""

DEAD_LETTER_REPLAY_SQL = CLEANED_CTE + """
SELECT seq, key, value, reason, reason = 'forbidden' AND NOT regexp_matches(
         value, '(^|[^\\p{L}\\p{Nd}])(HACK|SPAM|XXX)($|[^\\p{L}\\p{Nd}])') AS released
FROM validated WHERE reason IS NOT NULL
"""
