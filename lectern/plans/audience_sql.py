"""DuckDB statements of the audience results."""

from lectern.plans.lectures_sql import LINES_CTE, SPOKEN_CTE

PLAYS_CTE = """plays AS (SELECT DISTINCT course_id, user_id, chapter_id, viewed_at
  FROM chapter_views JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) USING (chapter_id)
  WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL)"""

PEAK_CONCURRENT_VIEWERS_SQL = f"""
WITH {PLAYS_CTE},
watching AS (SELECT a.course_id, a.viewed_at, count(DISTINCT b.user_id) AS n
  FROM (SELECT DISTINCT course_id, viewed_at FROM plays) a JOIN plays b ON a.course_id = b.course_id
   AND b.viewed_at <= a.viewed_at AND b.viewed_at > a.viewed_at - INTERVAL 30 MINUTES GROUP BY ALL)
SELECT course_id, max(n) AS peak_viewers, arg_min(viewed_at, (-n, viewed_at)) AS peak_at
FROM watching GROUP BY course_id"""

OUTAGE_VIEWER_IMPACT_SQL = """
WITH fatal AS (SELECT host, received_at AS t FROM app_logs WHERE line LIKE 'FATAL:%'),
marked AS (SELECT *, t > lag(t) OVER (PARTITION BY host ORDER BY t) + INTERVAL 5 MINUTES AS begins FROM fatal),
runs AS (SELECT host, t, sum(CASE WHEN begins THEN 1 ELSE 0 END) OVER (PARTITION BY host ORDER BY t) AS run
  FROM marked),
outages AS (SELECT host, min(t) AS outage_start, max(t) + INTERVAL 5 MINUTES AS outage_end,
  count(*) AS fatal_lines FROM runs GROUP BY host, run),
plays AS (SELECT DISTINCT user_id, viewed_at AS t FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL),
gaps AS (SELECT *, t > lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTES AS begins FROM plays),
numbered AS (SELECT user_id, t, sum(CASE WHEN begins THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY t) AS no
  FROM gaps),
watched AS (SELECT user_id, min(t) AS session_start, max(t) AS session_end FROM numbered GROUP BY user_id, no)
SELECT host, outage_start, outage_end, any_value(fatal_lines) AS fatal_lines, count(user_id) AS sessions,
       count(DISTINCT user_id) AS viewers, count(*) FILTER (session_end <= outage_end) AS stopped
FROM outages LEFT JOIN watched ON session_start <= outage_end AND session_end >= outage_start
GROUP BY host, outage_start, outage_end"""

COURSE_SURVIVAL_CURVE_SQL = f"""
WITH {PLAYS_CTE},
stays AS (SELECT course_id, user_id, min(viewed_at) AS first, max(viewed_at) AS last,
  count(DISTINCT chapter_id) AS seen FROM plays GROUP BY course_id, user_id),
ends AS (SELECT course_id, CAST(floor(epoch(last - first) / 86400) AS INTEGER) AS days,
  last < (SELECT max(viewed_at) FROM plays) - INTERVAL 336 HOURS AND 100 * seen <= 90 * total AS is_lost
  FROM stays JOIN (SELECT course_id, count(DISTINCT chapter_id) AS total FROM chapters GROUP BY 1) USING (course_id)),
counts AS (SELECT course_id, days, count(*) AS users, count(*) FILTER (is_lost) AS lost FROM ends GROUP BY 1, 2),
risks AS (SELECT course_id, days, lost,
  CAST(sum(users) OVER (PARTITION BY course_id ORDER BY days DESC) AS BIGINT) AS at_risk FROM counts)
SELECT course_id, days, at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY course_id ORDER BY days) AS survival
FROM risks WHERE lost > 0"""

COMMON_CHAPTER_PATHS_SQL = f"""
WITH {PLAYS_CTE},
marked AS (SELECT *, lag(chapter_id) OVER w AS before FROM plays
  WINDOW w AS (PARTITION BY course_id, user_id ORDER BY viewed_at, chapter_id)),
lists AS (SELECT course_id, user_id, list(chapter_id ORDER BY viewed_at, chapter_id) AS seen
  FROM marked WHERE before IS NULL OR before <> chapter_id GROUP BY course_id, user_id),
starts AS (SELECT *, unnest(range(1, len(seen))) AS a FROM lists),
paths AS (SELECT course_id, user_id, seen[a:b] AS path
  FROM (SELECT *, unnest(range(a + 1, len(seen) + 1)) AS b FROM starts) x)
SELECT course_id, array_to_string(path, ' ') AS path, CAST(len(path) AS INTEGER) AS chapters, viewers,
       viewers / audience AS share
FROM (SELECT course_id, path, count(DISTINCT user_id) AS viewers FROM paths GROUP BY ALL) p
JOIN (SELECT course_id, count(*) AS audience FROM lists GROUP BY 1) l USING (course_id)
WHERE viewers >= 10 AND viewers / audience >= 0.05"""

COURSE_KEY_PHRASES_SQL = rf"""
WITH {LINES_CTE},
texts AS (SELECT course_id, list_filter(string_split(
    lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' '), lambda w: w <> '') AS w FROM lines),
pairs AS (SELECT course_id, w[i] AS x, w[i + 1] AS y, count(*) AS a
  FROM (SELECT *, unnest(range(1, len(w))) AS i FROM texts) t GROUP BY ALL),
cells AS (SELECT *, CAST(sum(a) OVER (PARTITION BY course_id, x) AS DOUBLE) AS r,
  CAST(sum(a) OVER (PARTITION BY course_id, y) AS DOUBLE) AS c,
  CAST(sum(a) OVER (PARTITION BY course_id) AS DOUBLE) AS n FROM pairs),
scored AS (SELECT course_id, x || ' ' || y AS phrase, a AS occurrences, round(2 * (
    a * ln(a / (r * c / n))
    + CASE WHEN r > a THEN (r - a) * ln((r - a) / (r * (n - c) / n)) ELSE 0 END
    + CASE WHEN c > a THEN (c - a) * ln((c - a) / ((n - r) * c / n)) ELSE 0 END
    + CASE WHEN n - r - c + a > 0 THEN (n - r - c + a) * ln((n - r - c + a) / ((n - r) * (n - c) / n)) ELSE 0 END
  ), 4) AS score FROM cells
  WHERE a >= 2 AND a > r * c / n AND x NOT IN (SELECT word FROM boring_words) AND y NOT IN (SELECT word FROM boring_words))
SELECT course_id, CAST(position AS INTEGER) AS position, phrase, occurrences, score
FROM (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY score DESC, phrase) AS position FROM scored) s
WHERE position <= 10"""

RANKED_LECTURE_SEARCH_SQL = f"""
WITH {SPOKEN_CTE},
counts AS (SELECT file, word, count(*) AS tf FROM spoken GROUP BY file, word),
sizes AS (SELECT file, sum(tf) AS length FROM counts GROUP BY file),
corpus AS (SELECT count(*) AS files, avg(length) AS mean FROM sizes),
asked AS (SELECT * FROM counts WHERE word IN ('email', 'notes', 'for', 'the', 'coop')),
known AS (SELECT word, count(*) AS df FROM asked GROUP BY word),
scored AS (SELECT file, round(sum(ln(1 + (files - df + 0.5) / (df + 0.5)) * 2.2 * tf
    / (tf + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score, CAST(count(*) AS INTEGER) AS matched_words
  FROM asked JOIN known USING (word) JOIN sizes USING (file), corpus GROUP BY file),
best AS (SELECT *, CAST(row_number() OVER (ORDER BY score DESC, file) AS INTEGER) AS position FROM scored WHERE score > 0)
SELECT position, file, chapter_id, score, matched_words FROM best LEFT JOIN lectures USING (file) WHERE position <= 10"""


FIRST_PLAYS_CTE = """totals AS (SELECT course_id, count(*) AS total FROM chapters GROUP BY course_id),
seen AS (SELECT user_id, course_id, chapter_id, min(viewed_at) AS first_at
  FROM chapter_views JOIN chapters USING (chapter_id)
  WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL GROUP BY ALL)"""

NEXT_COURSE_AFTER_COMPLETION_SQL = f"""
WITH {FIRST_PLAYS_CTE},
started AS (SELECT user_id, course_id, min(first_at) AS started FROM seen GROUP BY ALL),
counted AS (SELECT *, row_number() OVER (PARTITION BY user_id, course_id ORDER BY first_at) AS n FROM seen),
completed AS (SELECT user_id, course_id, min(first_at) AS completed FROM counted JOIN totals USING (course_id)
  WHERE 100 * n > 90 * total GROUP BY ALL),
following AS (SELECT c.user_id, c.course_id, arg_min(s.course_id, (s.started, s.course_id)) AS next_course_id
  FROM completed c JOIN started s ON s.user_id = c.user_id AND s.started > c.completed GROUP BY ALL)
SELECT course_id, next_course_id, count(*) AS viewers, any_value(completions) AS completions,
       count(*) / any_value(completions) AS share
FROM following JOIN (SELECT course_id, count(*) AS completions FROM completed GROUP BY ALL) USING (course_id)
GROUP BY course_id, next_course_id"""

# The score of every day with a view, and then the days on which it changed.
COURSE_SCORE_HISTORY_SQL = f"""
WITH {FIRST_PLAYS_CTE},
days AS (SELECT DISTINCT course_id, CAST(first_at AS DATE) AS day FROM seen),
viewed AS (SELECT d.course_id, day, user_id, count(*) AS n FROM days d JOIN seen s
  ON s.course_id = d.course_id AND CAST(first_at AS DATE) <= day GROUP BY ALL),
scores AS (SELECT course_id, day, CAST(sum(CASE WHEN 100 * n > 90 * total THEN 10
    WHEN 100 * n > 50 * total AND 100 * n < 90 * total THEN 4
    WHEN 100 * n > 25 * total AND 100 * n < 50 * total THEN 2 ELSE 0 END) AS BIGINT) AS total_score
  FROM viewed JOIN totals USING (course_id) GROUP BY ALL),
changed AS (SELECT * FROM scores
  QUALIFY total_score IS DISTINCT FROM lag(total_score) OVER (PARTITION BY course_id ORDER BY day))
SELECT course_id, day AS valid_from, CAST(lead(day) OVER (PARTITION BY course_id ORDER BY day) - 1 AS DATE) AS valid_to,
       total_score FROM changed"""

VIEWER_DATA_ERASURE_SQL = """
SELECT user_id, chapter_id, viewed_at, ingested_at FROM chapter_views
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM staff_accounts WHERE user_id IS NOT NULL)"""
