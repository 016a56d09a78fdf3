"""DuckDB statements of the lecture and retention results."""

LINES_CTE = """lines AS (SELECT course_id, file, line_no, line FROM subtitles
  UNION ALL SELECT course_id, file, line_no, line FROM later_subtitles)"""

SPOKEN_CTE = LINES_CTE + r""",
spoken AS (SELECT * FROM (
    SELECT course_id, file, line_no,
           unnest(string_split(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS word
    FROM lines) x
  WHERE word <> '' AND word NOT IN (SELECT word FROM boring_words WHERE word IS NOT NULL))"""

LECTURE_SEARCH_INDEX_SQL = f"""
WITH {SPOKEN_CTE}
SELECT word, file, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos
FROM spoken GROUP BY word, file"""

HEARD_KEYWORD_RANKING_SQL = f"""
WITH {SPOKEN_CTE},
audience AS (SELECT chapter_id, count(DISTINCT user_id) AS viewers FROM chapter_views GROUP BY chapter_id),
heard AS (SELECT word, count(*) AS occurrences, CAST(sum(viewers) AS BIGINT) AS heard
          FROM spoken JOIN lectures l USING (file) LEFT JOIN audience a ON a.chapter_id = l.chapter_id
          WHERE l.chapter_id IS NOT NULL GROUP BY word)
SELECT row_number() OVER (ORDER BY heard DESC, word) AS position, word, occurrences, heard
FROM heard WHERE heard > 0"""

SUBTITLE_VOCABULARY_GROWTH_SQL = f"""
WITH {SPOKEN_CTE},
files AS (SELECT DISTINCT course_id, file FROM lines),
known AS (SELECT f.course_id, f.file, count(DISTINCT s.word) AS total_words
          FROM files f LEFT JOIN spoken s ON s.course_id = f.course_id AND s.file <= f.file GROUP BY 1, 2)
SELECT course_id, file, CAST(row_number() OVER w AS INT) AS position,
       total_words - coalesce(lag(total_words) OVER w, 0) AS new_words, total_words
FROM known WINDOW w AS (PARTITION BY course_id ORDER BY file)"""

CHAPTER_PACE_RETENTION_SQL = rf"""
WITH {LINES_CTE},
seen AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE user_id IS NOT NULL),
following AS (SELECT c.chapter_id, c.course_id, min(d.chapter_id) AS next_id
              FROM (SELECT DISTINCT * FROM chapters) c
              LEFT JOIN chapters d ON d.course_id = c.course_id AND d.chapter_id > c.chapter_id GROUP BY 1, 2),
audience AS (SELECT f.chapter_id, f.course_id, count(*) AS viewers,
               CASE WHEN f.next_id IS NOT NULL THEN count(*) FILTER (
                 (s.user_id, f.next_id) IN (SELECT (user_id, chapter_id) FROM seen)) END AS continued
             FROM following f JOIN seen s USING (chapter_id) GROUP BY f.chapter_id, f.course_id, f.next_id),
marked AS (SELECT l.chapter_id, line, regexp_full_match(line,
             '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}} --> [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}}') AS timed
           FROM lines JOIN lectures l USING (file)),
timed AS (SELECT *, CASE WHEN timed THEN
             3600 * (CAST(line[18:19] AS INT) - CAST(line[1:2] AS INT))
             + 60 * (CAST(line[21:22] AS INT) - CAST(line[4:5] AS INT))
             + (CAST(line[24:25] AS INT) - CAST(line[7:8] AS INT))
             + (CAST(line[27:29] AS INT) - CAST(line[10:12] AS INT)) / 1000 ELSE 0 END AS s,
             CASE WHEN timed OR regexp_full_match(line, '[0-9]+') THEN 0
                  ELSE len(list_filter(string_split(line, ' '), lambda x: x <> '')) END AS n FROM marked),
pace AS (SELECT chapter_id, CAST(sum(n) AS BIGINT) AS words, round(sum(s), 3) AS seconds FROM timed GROUP BY 1)
SELECT chapter_id, course_id, viewers, continued, continued / viewers AS continued_share, words, seconds,
       CASE WHEN seconds <> 0 THEN words / seconds * 60 END AS words_per_minute
FROM audience JOIN pace USING (chapter_id)"""

COURSE_COMPLETION_FUNNEL_BY_WEEK_SQL = """
WITH first AS (SELECT user_id, chapter_id, CAST(date_trunc('week', min(viewed_at)) AS DATE) AS week
  FROM chapter_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT course_id, count(DISTINCT chapter_id) AS total FROM chapters GROUP BY 1),
added AS (SELECT course_id, user_id, week, count(*) AS n
          FROM first JOIN (SELECT DISTINCT * FROM chapters) USING (chapter_id) GROUP BY 1, 2, 3),
running AS (SELECT course_id, week, n, total, sum(n) OVER (PARTITION BY course_id, user_id ORDER BY week) AS seen
            FROM added JOIN totals USING (course_id)),
percents AS (SELECT course_id, week, 100 * seen AS now, 100 * (seen - n) AS before, total FROM running),
counts AS (SELECT course_id, week, count(*) FILTER (before = 0) AS started,
             count(*) FILTER (now > 25 * total AND before <= 25 * total) AS over_25,
             count(*) FILTER (now > 50 * total AND before <= 50 * total) AS over_50,
             count(*) FILTER (now > 90 * total AND before <= 90 * total) AS over_90
           FROM percents GROUP BY 1, 2)
SELECT * FROM counts WHERE started + over_25 + over_50 + over_90 > 0"""

VIEWER_RETENTION_COHORTS_SQL = """
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', viewed_at) AS DATE) AS week FROM chapter_views
               WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL),
starts AS (SELECT user_id, min(week) AS cohort FROM weeks GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM starts GROUP BY 1)
SELECT cohort, CAST((week - cohort) // 7 AS INT) AS weeks_since, cohort_size, count(*) AS viewers,
       count(*) / cohort_size AS share
FROM weeks JOIN starts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, week, cohort_size"""

STAFF_VIEW_SHARE_SQL = """
WITH plays AS (SELECT course_id, chapter_id, user_id IN (SELECT user_id FROM staff_accounts) AS staff
  FROM chapter_views JOIN (SELECT DISTINCT * FROM chapters) USING (chapter_id) WHERE user_id IS NOT NULL)
SELECT course_id, count(*) AS plays, count(*) FILTER (staff) AS staff_plays,
       count(*) FILTER (staff) / count(*) AS staff_play_share,
       count(DISTINCT chapter_id) AS chapters,
       count(DISTINCT chapter_id) FILTER (staff) AS staff_chapters,
       count(DISTINCT chapter_id) FILTER (staff) / count(DISTINCT chapter_id) AS staff_chapter_share,
       count(DISTINCT chapter_id) FILTER (NOT staff) AS chapters_without_staff
FROM plays GROUP BY course_id"""
