"""DuckDB statements of the final tables the streaming jobs converge to."""

from lectern.plans.engagement_sql import USER_COURSE_PROGRESS_SQL
from lectern.plans.words_sql import WORD_COUNTS_SQL

DEDUP_VIEWS_SQL = """
SELECT DISTINCT user_id, chapter_id, viewed_at, ingested_at FROM chapter_views"""

VIEWS_PER_HOUR_SQL = """
WITH r AS (SELECT DISTINCT user_id, chapter_id, viewed_at, ingested_at FROM chapter_views
           WHERE viewed_at IS NOT NULL),
w AS (SELECT date_trunc('hour', viewed_at) AS window_start, user_id,
             ingested_at > date_trunc('hour', viewed_at) + INTERVAL 2 HOUR AS late FROM r)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE NOT late) AS plays, count(*) FILTER (WHERE late) AS late_plays,
       count(DISTINCT user_id) FILTER (WHERE NOT late) AS viewers
FROM w GROUP BY window_start"""

LOG_LEVELS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', received_at) AS window_start, split_part(line, ':', 1) AS level,
       count(*) AS line_count
FROM app_logs GROUP BY 1, 2"""

ERROR_BURST_ALERTS_SQL = """
SELECT host, time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start, count(*) AS error_lines
FROM app_logs WHERE split_part(line, ':', 1) IN ('ERROR', 'FATAL')
GROUP BY 1, 2 HAVING count(*) >= 5"""

COURSE_PROGRESS_SQL = USER_COURSE_PROGRESS_SQL
LIVE_WORD_COUNTS_SQL = WORD_COUNTS_SQL
