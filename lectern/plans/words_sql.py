"""DuckDB statements of the subtitle-word results, over views named after the
tables."""

# Normalised words of every subtitle line: everything but ASCII letters and
# the six whitespace characters deleted, lower-cased, split at single spaces,
# empty pieces dropped.
WORDS_CTE = r"""w AS (
  SELECT course_id, word FROM (
    SELECT course_id,
           unnest(string_split(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS word
    FROM subtitles) x
  WHERE word <> '')"""

CONTENT_CTE = WORDS_CTE + """,
cw AS (SELECT course_id, word FROM w
       WHERE word NOT IN (SELECT word FROM boring_words WHERE word IS NOT NULL))"""

WORD_COUNTS_SQL = f"""
WITH {CONTENT_CTE}
SELECT word, count(*) AS occurrences FROM cw GROUP BY word"""

KEYWORD_RANKING_SQL = f"""
{WORD_COUNTS_SQL} ORDER BY occurrences DESC, word LIMIT 10"""

RAREST_WORDS_SQL = f"""
{WORD_COUNTS_SQL} ORDER BY occurrences, word LIMIT 10"""

TOP_WORDS_INCLUDING_BORING_SQL = f"""
WITH {WORDS_CTE}
SELECT word, count(*) AS occurrences FROM w GROUP BY word ORDER BY occurrences DESC, word LIMIT 10"""

WORD_FREQUENCY_RANKING_SQL = f"""
WITH c AS ({WORD_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS BIGINT) AS position, word, occurrences
FROM c"""

BORING_WORD_HITS_SQL = f"""
WITH {WORDS_CTE}
SELECT word, count(*) AS occurrences FROM w
WHERE word IN (SELECT word FROM boring_words) GROUP BY word"""

BORING_WORD_LIST_SQL = """
SELECT DISTINCT word FROM boring_words WHERE word IS NOT NULL"""

DERIVE_BORING_WORDS_SQL = f"""
WITH {WORDS_CTE}
SELECT word, count(DISTINCT course_id) AS courses FROM w GROUP BY word
HAVING count(DISTINCT course_id) = (SELECT count(DISTINCT course_id) FROM subtitles)"""

COURSE_TOP_KEYWORDS_SQL = f"""
WITH {CONTENT_CTE},
c AS (SELECT course_id, word, count(*) AS occurrences FROM cw GROUP BY course_id, word),
r AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY occurrences DESC, word) AS position FROM c)
SELECT course_id, CAST(position AS INTEGER) AS position, word, occurrences FROM r WHERE position <= 10"""

COURSE_DISTINCTIVE_WORDS_SQL = f"""
WITH {CONTENT_CTE},
c AS (SELECT course_id, word, count(*) AS n FROM cw GROUP BY course_id, word),
tot AS (SELECT course_id, sum(n) AS total FROM c GROUP BY course_id),
df AS (SELECT word, count(*) AS df FROM c GROUP BY word),
sc AS (SELECT c.course_id, c.word,
              (c.n / tot.total) * ln((SELECT count(DISTINCT course_id) FROM subtitles) / df.df) AS weight
       FROM c JOIN tot USING (course_id) JOIN df USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY weight DESC, word) AS position
      FROM sc WHERE weight > 0)
SELECT course_id, CAST(position AS INTEGER) AS position, word, weight FROM r WHERE position <= 10"""

COURSE_SIMILARITY_SQL = f"""
WITH {CONTENT_CTE},
c AS (SELECT course_id, word, count(*) AS n FROM cw GROUP BY course_id, word),
nrm AS (SELECT course_id, sqrt(sum(n * n)) AS norm FROM c GROUP BY course_id),
dot AS (SELECT a.course_id AS course_id, b.course_id AS other_course_id, sum(a.n * b.n) AS d
        FROM c a JOIN c b ON a.word = b.word AND a.course_id <> b.course_id
        GROUP BY a.course_id, b.course_id),
sim AS (SELECT dot.course_id, dot.other_course_id, d / (na.norm * nb.norm) AS similarity
        FROM dot JOIN nrm na ON na.course_id = dot.course_id
                 JOIN nrm nb ON nb.course_id = dot.other_course_id),
r AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, other_course_id) AS rk
      FROM sim WHERE similarity > 0)
SELECT course_id, CAST(rk AS INTEGER) AS rank, other_course_id, similarity FROM r WHERE rk <= 5"""

NORMALIZED_SUBTITLE_LINES_SQL = r"""
SELECT file, line_no, lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')) AS normalized
FROM subtitles"""

LINE_FIELD_COUNTS_SQL = """
SELECT file, line_no, CAST(len(string_split(line, ' ')) AS INTEGER) AS fields FROM subtitles"""

# Java-style split: trailing empty pieces removed; an all-space line has none.
TOKENS_CTE = r"""tk AS (
  SELECT file, line_no, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS token_index,
         unnest(parts) AS token
  FROM (SELECT file, line_no,
               CASE WHEN regexp_matches(line, '^ +$') THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS parts
        FROM subtitles) s)"""

SUBTITLE_TOKENS_SQL = f"""
WITH {TOKENS_CTE}
SELECT file, line_no, token_index, token FROM tk"""

TOKEN_LENGTH_HISTOGRAM_SQL = f"""
WITH {TOKENS_CTE}
SELECT CAST(length(token) AS INTEGER) AS length, count(*) AS tokens FROM tk GROUP BY 1"""

SUBTITLE_CUES_SQL = r"""
WITH l AS (SELECT course_id, file, line_no, line,
                  regexp_matches(line, '^[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}$') AS is_time
           FROM subtitles),
owned AS (SELECT file, line_no, line,
                 last_value(CASE WHEN is_time THEN line_no WHEN line = '' THEN -1 END IGNORE NULLS)
                   OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS cue,
                 is_time OR line = '' AS is_anchor
          FROM l),
txt AS (SELECT file, cue AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS text
        FROM owned WHERE NOT is_anchor AND cue > 0 GROUP BY file, cue),
t AS (SELECT file, line_no, course_id,
             ((CAST(substr(line, 1, 2) AS BIGINT) * 3600 + CAST(substr(line, 4, 2) AS BIGINT) * 60
               + CAST(substr(line, 7, 2) AS BIGINT)) * 1000 + CAST(substr(line, 10, 3) AS BIGINT)) AS start_ms,
             ((CAST(substr(line, 18, 2) AS BIGINT) * 3600 + CAST(substr(line, 21, 2) AS BIGINT) * 60
               + CAST(substr(line, 24, 2) AS BIGINT)) * 1000 + CAST(substr(line, 27, 3) AS BIGINT)) AS end_ms
      FROM l WHERE is_time),
num AS (SELECT file, line_no + 1 AS line_no,
               CASE WHEN regexp_matches(line, '^[0-9]+$') THEN TRY_CAST(line AS BIGINT) END AS cue_no
        FROM subtitles)
SELECT t.file, t.line_no, t.course_id, num.cue_no, t.start_ms, t.end_ms, coalesce(txt.text, '') AS text
FROM t LEFT JOIN num USING (file, line_no) LEFT JOIN txt USING (file, line_no)"""

COURSE_SPEAKING_RATE_SQL = f"""
WITH c AS ({SUBTITLE_CUES_SQL}),
pc AS (SELECT course_id,
              len(list_filter(string_split(replace(text, chr(10), ' '), ' '), lambda x: x <> '')) AS words,
              (end_ms - start_ms) / 1000.0 AS seconds
       FROM c)
SELECT course_id, count(*) AS cues, CAST(sum(words) AS BIGINT) AS words, CAST(sum(seconds) AS DOUBLE) AS seconds,
       CASE WHEN sum(seconds) <> 0 THEN sum(words) / CAST(sum(seconds) AS DOUBLE) * 60 END AS words_per_minute
FROM pc GROUP BY course_id"""


MISSPELT_WORDS_SQL = r"""
WITH texts AS (SELECT line, false AS in_title FROM subtitles
  UNION ALL SELECT line, false FROM later_subtitles
  UNION ALL SELECT title, true FROM (SELECT DISTINCT course_id, title FROM courses)),
found AS (SELECT in_title,
  unnest(string_split(lower(regexp_replace(line, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS word FROM texts),
counts AS (SELECT word, count(*) AS occurrences, bool_or(in_title) AS in_title FROM found WHERE word <> '' GROUP BY word),
pairs AS (SELECT a.*, b.word AS meant, b.occurrences AS n, levenshtein(a.word, b.word) AS distance
  FROM counts a JOIN counts b ON b.occurrences >= 10 * a.occurrences AND length(a.word) >= 5
   AND abs(length(a.word) - length(b.word)) <= 2)
SELECT word, occurrences, meant AS suggestion, n AS suggestion_occurrences, CAST(distance AS INTEGER) AS distance, in_title
FROM pairs WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, n DESC, meant) = 1"""
