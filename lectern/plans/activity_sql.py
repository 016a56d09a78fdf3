"""DuckDB statements of the viewing-activity and validation results."""

DAILY_ACTIVE_VIEWERS_SQL = """
SELECT CAST(viewed_at AS DATE) AS day, count(*) AS plays, count(DISTINCT user_id) AS viewers
FROM chapter_views WHERE viewed_at IS NOT NULL GROUP BY 1"""

COURSE_DAILY_VIEWS_SQL = """
SELECT c.course_id, CAST(v.viewed_at AS DATE) AS day, count(*) AS plays, count(DISTINCT v.user_id) AS viewers
FROM chapter_views v JOIN chapters c USING (chapter_id)
WHERE v.user_id IS NOT NULL AND v.viewed_at IS NOT NULL GROUP BY 1, 2"""

HOURLY_VIEW_PROFILE_SQL = """
SELECT CAST(isodow(viewed_at) AS INTEGER) AS weekday, CAST(hour(viewed_at) AS INTEGER) AS hour, count(*) AS plays
FROM chapter_views WHERE viewed_at IS NOT NULL GROUP BY 1, 2"""

LATE_VIEW_AUDIT_SQL = """
WITH d AS (SELECT CAST(viewed_at AS DATE) AS day,
                  (epoch_us(ingested_at) - epoch_us(viewed_at)) / 1e6 AS delay
           FROM chapter_views WHERE viewed_at IS NOT NULL)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       max(delay) AS max_delay_seconds
FROM d GROUP BY day"""

CHAPTER_FIRST_VIEWS_SQL = """
SELECT user_id, chapter_id, min(viewed_at) AS first_viewed_at, count(*) AS plays
FROM chapter_views WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL GROUP BY 1, 2"""

VIEWING_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT user_id, chapter_id, viewed_at, ingested_at FROM chapter_views
           WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL),
g AS (SELECT *, lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at, chapter_id) AS prev FROM r),
f AS (SELECT *, CASE WHEN prev IS NULL OR viewed_at > prev + INTERVAL 30 MINUTE THEN viewed_at END AS start FROM g),
s AS (SELECT *, max(start) OVER (PARTITION BY user_id ORDER BY viewed_at, chapter_id
                                 ROWS UNBOUNDED PRECEDING) AS session_start FROM f)
SELECT user_id, session_start, max(viewed_at) AS session_end, count(*) AS plays,
       count(DISTINCT chapter_id) AS chapters
FROM s GROUP BY user_id, session_start"""

VIEW_QUALITY_REPORT_SQL = """
WITH k AS (SELECT DISTINCT chapter_id FROM chapters),
v AS (SELECT cv.*, k.chapter_id IS NOT NULL AS known FROM chapter_views cv LEFT JOIN k USING (chapter_id)),
a AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
             count(*) FILTER (WHERE chapter_id IS NULL) AS null_chapter_id,
             count(*) FILTER (WHERE viewed_at IS NULL) AS null_viewed_at,
             count(*) FILTER (WHERE chapter_id IS NOT NULL AND NOT known) AS unknown_chapter,
             count(*) FILTER (WHERE viewed_at IS NOT NULL AND
                              (epoch_us(ingested_at) - epoch_us(viewed_at)) / 1e6 > 3600) AS late_rows,
             count(*) FILTER (WHERE ingested_at < viewed_at) AS arrived_before_viewed
      FROM v),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, chapter_id, viewed_at, ingested_at FROM chapter_views))
SELECT 'rows' AS check_name, rows AS count FROM a UNION ALL
SELECT 'null_user_id', null_user_id FROM a UNION ALL
SELECT 'null_chapter_id', null_chapter_id FROM a UNION ALL
SELECT 'null_viewed_at', null_viewed_at FROM a UNION ALL
SELECT 'unknown_chapter', unknown_chapter FROM a UNION ALL
SELECT 'exact_repeats', rows - d.n FROM a, d UNION ALL
SELECT 'late_rows', late_rows FROM a UNION ALL
SELECT 'arrived_before_viewed', arrived_before_viewed FROM a"""

RANKING_JOIN_AUDIT_SQL = """
WITH k AS (SELECT DISTINCT chapter_id FROM chapters),
vc AS (SELECT DISTINCT c.course_id FROM chapter_views v JOIN chapters c USING (chapter_id)
       WHERE v.user_id IS NOT NULL),
tc AS (SELECT DISTINCT course_id FROM courses)
SELECT 'null_ids' AS check_name, count(*) AS count FROM chapter_views WHERE user_id IS NULL OR chapter_id IS NULL
UNION ALL
SELECT 'unknown_chapter_views', count(*) FROM chapter_views
 WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND chapter_id NOT IN (SELECT chapter_id FROM k)
UNION ALL
SELECT 'viewed_untitled_courses', count(*) FROM vc WHERE course_id NOT IN (SELECT course_id FROM tc)
UNION ALL
SELECT 'unviewed_titled_courses', count(*) FROM tc WHERE course_id NOT IN (SELECT course_id FROM vc)
UNION ALL
SELECT 'repeated_title_rows', (SELECT count(*) FROM courses) -
                              (SELECT count(*) FROM (SELECT DISTINCT course_id, title FROM courses))"""

COURSE_TITLE_AUDIT_SQL = """
WITH t AS (SELECT course_id, count(*) AS title_rows, count(DISTINCT title) AS distinct_titles,
                  bool_or(title <> trim(title, ' ')) AS padded, bool_or(title = '') AS empty
           FROM courses GROUP BY course_id),
c AS (SELECT DISTINCT course_id FROM chapters),
j AS (SELECT coalesce(t.course_id, c.course_id) AS course_id, coalesce(t.title_rows, 0) AS title_rows,
             coalesce(t.distinct_titles, 0) AS distinct_titles, coalesce(t.padded, false) AS padded,
             coalesce(t.empty, false) AS empty, c.course_id IS NOT NULL AS has_chapters
      FROM t FULL OUTER JOIN c ON t.course_id = c.course_id)
SELECT * FROM j WHERE title_rows <> 1 OR padded OR empty OR NOT has_chapters"""

VIEW_EXPORT_INGEST_SQL = r"""
WITH d AS (SELECT file, line_no, any_value(line) AS line FROM view_exports GROUP BY file, line_no),
f AS (SELECT file, line_no, line, string_split(line, ',') AS p FROM d),
g AS (SELECT file, line_no, line, trim(p[1], ' ') AS a, trim(p[2], ' ') AS b,
             regexp_replace(p[3], '^ +|[ \r]+$', '', 'g') AS c, len(p) AS n FROM f),
h AS (SELECT file, line_no, line,
             CASE WHEN n >= 2 AND regexp_matches(a, '^-?[0-9]+$') THEN TRY_CAST(a AS BIGINT) END AS user_id,
             CASE WHEN n >= 2 AND regexp_matches(b, '^-?[0-9]+$') THEN TRY_CAST(b AS BIGINT) END AS chapter_id,
             CASE WHEN regexp_matches(c, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  THEN CAST(try_strptime(c, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS viewed_at
      FROM g)
SELECT file, line_no, user_id, chapter_id, viewed_at FROM h
WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL"""

COURSE_RANKING_FROM_EXPORTS_SQL = f"""
WITH e AS ({VIEW_EXPORT_INGEST_SQL}),
v AS (SELECT DISTINCT user_id, chapter_id FROM e),
t AS (SELECT course_id, count(*) AS total FROM chapters GROUP BY course_id),
p AS (SELECT c.course_id, v.user_id, count(*) AS viewed FROM v JOIN chapters c USING (chapter_id) GROUP BY 1, 2),
s AS (SELECT p.course_id,
        CASE WHEN 100 * viewed > 90 * total THEN 10
             WHEN 100 * viewed > 50 * total AND 100 * viewed < 90 * total THEN 4
             WHEN 100 * viewed > 25 * total AND 100 * viewed < 50 * total THEN 2
             ELSE 0 END AS score
      FROM p JOIN t USING (course_id)),
tot AS (SELECT course_id, CAST(sum(score) AS BIGINT) AS total_score FROM s GROUP BY course_id)
SELECT tot.course_id, ti.title, tot.total_score
FROM tot JOIN (SELECT DISTINCT course_id, title FROM courses) ti USING (course_id)
ORDER BY total_score, course_id, title"""

EXPORT_RECONCILIATION_SQL = f"""
WITH e AS (SELECT user_id, chapter_id, count(*) AS n FROM ({VIEW_EXPORT_INGEST_SQL}) GROUP BY 1, 2),
r AS (SELECT user_id, chapter_id, count(*) AS n FROM (SELECT DISTINCT * FROM chapter_views)
      WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, chapter_id, coalesce(e.n, 0) AS exported_plays, coalesce(r.n, 0) AS recorded_plays
FROM e FULL JOIN r USING (user_id, chapter_id) WHERE coalesce(e.n, 0) <> coalesce(r.n, 0)"""
