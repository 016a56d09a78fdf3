"""DuckDB statements of the log-line results, over a view named app_logs."""

# Text before the first colon, or the whole line without one.
LEVEL_EXPR = "split_part(line, ':', 1)"

LOG_LEVEL_COUNTS_SQL = f"""
SELECT {LEVEL_EXPR} AS level, count(*) AS line_count FROM app_logs GROUP BY 1"""

LOG_LEVEL_REPORT_SQL = f"""
SELECT level || ' has ' || CAST(line_count AS VARCHAR) || ' instances' AS report_line
FROM ({LOG_LEVEL_COUNTS_SQL}) c"""

PARSED_LOG_LINES_SQL = f"""
SELECT received_at, host, {LEVEL_EXPR} AS level,
       CASE WHEN strpos(line, ':') > 0 THEN split_part(line, ':', 2) END AS message
FROM app_logs"""

NORMALIZED_LEVEL_COUNTS_SQL = f"""
SELECT upper(trim({LEVEL_EXPR}, ' ')) AS normalized_level, count(*) AS line_count FROM app_logs GROUP BY 1"""

HOST_LEVEL_COUNTS_SQL = f"""
SELECT host, {LEVEL_EXPR} AS level, count(*) AS line_count FROM app_logs GROUP BY 1, 2"""

DAILY_ERROR_COUNTS_SQL = f"""
SELECT host, CAST(received_at AS DATE) AS day, {LEVEL_EXPR} AS level, count(*) AS line_count
FROM app_logs WHERE {LEVEL_EXPR} IN ('ERROR', 'FATAL') GROUP BY 1, 2, 3"""

HOST_ERROR_RATES_SQL = f"""
SELECT host, CAST(received_at AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE {LEVEL_EXPR} IN ('ERROR', 'FATAL')) AS error_lines,
       count(*) FILTER (WHERE {LEVEL_EXPR} IN ('ERROR', 'FATAL')) / count(*) AS error_share
FROM app_logs GROUP BY 1, 2"""

LOG_WEEKDAY_COUNTS_SQL = """
SELECT string_split(line, ' ')[2] AS weekday, count(*) AS line_count FROM app_logs GROUP BY 1"""

FILTERED_LOG_TOKENS_SQL = """
SELECT received_at, host, token_index, token FROM (
  SELECT received_at, host, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS token_index, unnest(p) AS token
  FROM (SELECT received_at, host, string_split(line, ' ') AS p FROM app_logs) s) t
WHERE length(token) > 1"""

LOG_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS occurrences FROM (
  SELECT unnest(string_split(line, ' ')) AS token FROM app_logs) t
WHERE length(token) > 1 GROUP BY token"""

LOG_EVENT_TIMES_SQL = r"""
WITH m AS (
  SELECT received_at, host,
         regexp_extract(line, '^(INFO|WARN|ERROR|DEBUG|FATAL): (Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday) ([1-9]|[12][0-9]|3[01]) (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})( .*)?$',
                        ['level', 'wd', 'd', 'mon', 'hhmm']) AS g
  FROM app_logs
  WHERE regexp_matches(line, '^(INFO|WARN|ERROR|DEBUG|FATAL): (Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday) ([1-9]|[12][0-9]|3[01]) (January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{4})( .*)?$')),
p AS (
  SELECT received_at, host, g.level AS level, CAST(g.d AS INTEGER) AS day_of_month,
         list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                        'September', 'October', 'November', 'December'], g.mon) AS mon,
         CAST(substr(g.hhmm, 1, 2) AS INTEGER) AS hh, CAST(substr(g.hhmm, 3, 2) AS INTEGER) AS mi
  FROM m),
t AS (
  SELECT *, try_strptime(printf('%04d-%02d-%02d %02d:%02d', year(received_at), mon, day_of_month, hh, mi), '%Y-%m-%d %H:%M') AS this_year,
            try_strptime(printf('%04d-%02d-%02d %02d:%02d', year(received_at) - 1, mon, day_of_month, hh, mi), '%Y-%m-%d %H:%M') AS prev_year
  FROM p)
SELECT received_at, host, level, day_of_month,
       CASE WHEN this_year IS NULL OR this_year > received_at + INTERVAL 1 DAY THEN prev_year ELSE this_year END
         AS event_time
FROM t"""

LOG_MESSAGE_PATTERNS_SQL = """
WITH p AS (SELECT host, received_at, regexp_replace(regexp_replace(line,
    ' ?(Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday) [0-9]{1,2} (January|February|March|April|May|June'
    || '|July|August|September|October|November|December) [0-9]{4}', ''), '[0-9]+', '#', 'g') AS pattern
  FROM app_logs)
SELECT pattern, count(*) AS line_count, count(DISTINCT host) AS hosts,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM p GROUP BY pattern"""
