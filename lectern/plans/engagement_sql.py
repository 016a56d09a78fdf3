"""DuckDB statements of the engagement results, over views named after the
tables. Shared common table expressions come first."""

# Distinct (user, chapter) plays with both ids present.
VIEWS_CTE = """v AS (
  SELECT DISTINCT user_id, chapter_id FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL)"""

# Per (course, user): viewed, total, percent, score (strict bands).
PROGRESS_CTES = VIEWS_CTE + """,
t AS (SELECT course_id, count(*) AS total FROM chapters GROUP BY course_id),
p AS (SELECT c.course_id, v.user_id, count(*) AS viewed
      FROM v JOIN chapters c USING (chapter_id) GROUP BY c.course_id, v.user_id),
s AS (SELECT p.course_id, p.user_id, p.viewed, t.total, 100 * p.viewed / t.total AS percent,
        CAST(CASE WHEN 100 * viewed > 90 * total THEN 10
             WHEN 100 * viewed > 50 * total AND 100 * viewed < 90 * total THEN 4
             WHEN 100 * viewed > 25 * total AND 100 * viewed < 50 * total THEN 2
             ELSE 0 END AS INTEGER) AS score
      FROM p JOIN t USING (course_id))"""

COURSE_ENGAGEMENT_RANKING_SQL = f"""
WITH {PROGRESS_CTES},
tot AS (SELECT course_id, CAST(sum(score) AS BIGINT) AS total_score FROM s GROUP BY course_id)
SELECT tot.course_id, ti.title, tot.total_score
FROM tot JOIN (SELECT DISTINCT course_id, title FROM courses) ti USING (course_id)
ORDER BY total_score, course_id, title"""

DISTINCT_VIEWS_SQL = f"WITH {VIEWS_CTE} SELECT user_id, chapter_id FROM v"

VIEWS_WITH_COURSE_SQL = f"""
WITH {VIEWS_CTE}
SELECT v.user_id, v.chapter_id, c.course_id FROM v JOIN chapters c USING (chapter_id)"""

COURSE_CHAPTER_COUNTS_SQL = """
SELECT course_id, count(*) AS chapter_count FROM chapters GROUP BY course_id"""

USER_COURSE_PROGRESS_SQL = f"""
WITH {PROGRESS_CTES}
SELECT course_id, user_id, viewed, total, percent, score FROM s"""

COURSE_SCORE_TOTALS_SQL = f"""
WITH {PROGRESS_CTES}
SELECT course_id, CAST(sum(score) AS BIGINT) AS total_score, count(*) AS viewers
FROM s GROUP BY course_id"""

COURSE_RANKING_REPORT_SQL = f"""
WITH r AS ({COURSE_ENGAGEMENT_RANKING_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_score, course_id, title) AS BIGINT) AS line_no,
       '(' || CAST(total_score AS VARCHAR) || ',' || title || ')' AS report_line
FROM r"""

COURSE_CHAPTERS_SQL = """
SELECT chapter_id, course_id FROM chapters WHERE course_id = 1"""

COURSE_CHAPTER_COUNT_LOOKUP_SQL = """
SELECT course_id, count(*) AS chapter_count FROM chapters WHERE course_id = 4 GROUP BY course_id"""

LOWEST_SCORING_COURSES_SQL = f"""
SELECT * FROM ({COURSE_ENGAGEMENT_RANKING_SQL}) ORDER BY total_score, course_id, title LIMIT 5"""

CHAPTERS_SEEN_BY_USER_SQL = f"""
WITH {VIEWS_CTE}
SELECT user_id, list_sort(list(chapter_id)) AS chapters, count(*) AS chapter_count
FROM v GROUP BY user_id"""

SALTED_CHAPTER_PLAY_COUNTS_SQL = """
SELECT chapter_id, count(*) AS plays, count(DISTINCT user_id) AS players
FROM chapter_views GROUP BY chapter_id"""

SCORE_BAND_DISTRIBUTION_SQL = f"""
WITH {PROGRESS_CTES},
b AS (SELECT CASE WHEN 100 * viewed < 25 * total THEN 'under_25'
                  WHEN 100 * viewed = 25 * total THEN 'at_25'
                  WHEN 100 * viewed < 50 * total THEN '25_to_50'
                  WHEN 100 * viewed = 50 * total THEN 'at_50'
                  WHEN 100 * viewed < 90 * total THEN '50_to_90'
                  WHEN 100 * viewed = 90 * total THEN 'at_90'
                  ELSE 'over_90' END AS band FROM s)
SELECT band, count(*) AS pairs,
       CAST(CASE band WHEN 'over_90' THEN 10 WHEN '50_to_90' THEN 4 WHEN '25_to_50' THEN 2 ELSE 0 END
            AS INTEGER) AS score
FROM b GROUP BY band"""

USER_COMPLETED_COURSES_SQL = f"""
WITH {PROGRESS_CTES}
SELECT user_id, list_sort(list(course_id)) AS courses, count(*) AS completed
FROM s WHERE 100 * viewed > 90 * total GROUP BY user_id"""

TOP_COURSES_BY_VIEWERS_SQL = f"""
WITH {PROGRESS_CTES},
cv AS (SELECT course_id, count(*) AS viewers FROM p GROUP BY course_id),
ti AS (SELECT course_id, min(title) AS title FROM courses GROUP BY course_id)
SELECT cv.course_id, ti.title, cv.viewers FROM cv LEFT JOIN ti USING (course_id)
ORDER BY viewers DESC, course_id LIMIT 10"""

COURSE_DROPOFF_FUNNEL_SQL = f"""
WITH {PROGRESS_CTES},
cv AS (SELECT course_id, count(*) AS course_viewers FROM p GROUP BY course_id),
chv AS (SELECT chapter_id, count(*) AS viewers FROM v GROUP BY chapter_id),
pos AS (SELECT chapter_id, course_id,
               CAST(row_number() OVER (PARTITION BY course_id ORDER BY chapter_id) AS INTEGER) AS position
        FROM chapters)
SELECT pos.course_id, pos.chapter_id, pos.position, coalesce(chv.viewers, 0) AS viewers,
       cv.course_viewers, coalesce(chv.viewers, 0) / cv.course_viewers AS share
FROM pos JOIN cv USING (course_id) LEFT JOIN chv USING (chapter_id)"""

CO_VIEWED_COURSES_SQL = f"""
WITH {PROGRESS_CTES}
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_viewers
FROM p a JOIN p b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY a.course_id, b.course_id"""

WEEKLY_COURSE_RANKING_SQL = """
WITH w AS (SELECT DISTINCT CAST(date_trunc('week', viewed_at) AS DATE) AS week, user_id, chapter_id
           FROM chapter_views
           WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL),
t AS (SELECT course_id, count(*) AS total FROM chapters GROUP BY course_id),
p AS (SELECT w.week, c.course_id, w.user_id, count(*) AS viewed
      FROM w JOIN chapters c USING (chapter_id) GROUP BY 1, 2, 3),
s AS (SELECT week, course_id,
        CASE WHEN 100 * viewed > 90 * total THEN 10
             WHEN 100 * viewed > 50 * total AND 100 * viewed < 90 * total THEN 4
             WHEN 100 * viewed > 25 * total AND 100 * viewed < 50 * total THEN 2
             ELSE 0 END AS score
      FROM p JOIN t USING (course_id)),
tot AS (SELECT week, course_id, CAST(sum(score) AS BIGINT) AS total_score FROM s GROUP BY 1, 2)
SELECT tot.week, tot.course_id, ti.title, tot.total_score
FROM tot JOIN (SELECT DISTINCT course_id, title FROM courses) ti USING (course_id)"""


# Connected components of the course graph (courses linked by a shared
# viewer), by the transitive closure of the links.
COURSE_VIEWER_GROUPS_SQL = f"""
WITH RECURSIVE {PROGRESS_CTES},
e AS (SELECT DISTINCT a.course_id AS src, b.course_id AS dst FROM p a JOIN p b USING (user_id)),
r(course_id, reach) AS (
  SELECT src, dst FROM e
  UNION
  SELECT r.course_id, e.dst FROM r JOIN e ON r.reach = e.src),
g AS (SELECT course_id, min(reach) AS group_id FROM r GROUP BY course_id)
SELECT course_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g"""
