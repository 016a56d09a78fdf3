"""Lecture and retention results on small tables, worked out by hand."""

from datetime import date

from lectern.operators import lectures as L
from lectern.operators import retention as R
from lectern.operators.logs import message_patterns

LINES = "course_id bigint, file string, line_no bigint, line string"
VIEWS = "user_id bigint, chapter_id bigint, viewed_at string"


def views_of(spark, rows):
    return spark.createDataFrame(rows, VIEWS).selectExpr(
        "user_id", "chapter_id", "cast(viewed_at as timestamp_ntz) viewed_at")


def test_index_and_vocabulary(spark):
    lines = spark.createDataFrame([(1, "a", 1, "Loop the loop"), (1, "a", 3, "loop"), (1, "b", 1, "a Heap, loop"),
                                   (1, "c", 1, "42")], LINES)
    boring = spark.createDataFrame([("the",), ("a",)], "word string")
    index = {(r.word, r.file): (r.occurrences, r.line_nos) for r in L.word_index(lines, boring).collect()}
    assert index == {("loop", "a"): (3, [1, 3]), ("loop", "b"): (1, [1]), ("heap", "b"): (1, [1])}
    growth = sorted(tuple(r) for r in L.vocabulary_growth(lines, boring).collect())
    assert growth == [(1, "a", 1, 1, 1), (1, "b", 2, 1, 2), (1, "c", 3, 0, 2)]


def test_funnel_counts_each_bound_once(spark):
    # Four chapters: one is exactly 25 percent, two exactly 50, so neither is above.
    chapters = spark.createDataFrame([(c, 1) for c in range(1, 5)], "chapter_id bigint, course_id bigint")
    views = views_of(spark, [(7, 1, "2026-01-05 10:00:00"), (7, 1, "2026-01-12 10:00:00"),
                             (7, 2, "2026-01-18 23:59:59"), (7, 3, "2026-01-19 00:00:00"),
                             (7, 4, "2026-01-20 00:00:00"), (8, 4, None), (None, 1, "2026-01-05 10:00:00")])
    got = sorted(tuple(r) for r in R.weekly_funnel(views, chapters).collect())
    assert got == [(1, date(2026, 1, 5), 1, 0, 0, 0), (1, date(2026, 1, 12), 0, 1, 0, 0),
                   (1, date(2026, 1, 19), 0, 0, 1, 1)]


def test_cohorts(spark):
    views = views_of(spark, [(1, 1, "2026-01-05 10:00:00"), (2, 1, "2026-01-11 10:00:00"),
                             (2, 2, "2026-01-19 10:00:00"), (2, 2, "2026-01-19 10:00:00")])
    got = sorted(tuple(r) for r in R.weekly_cohorts(views).collect())
    assert got == [(date(2026, 1, 5), 0, 2, 2, 1.0), (date(2026, 1, 5), 2, 2, 1, 0.5)]


def test_patterns_lose_the_first_time_and_all_numbers(spark):
    # made-up log lines for the test
    logs = spark.createDataFrame(
        [("a", "INFO: Monday 2 March 0915 took 31 of 5"), ("b", "INFO: Friday 13 March 1200 took 4 of 77"),
         ("a", "x\nMonday 2 March 0915 Monday 2 March 0915")], "host string, line string").selectExpr(
        "*", "timestamp_ntz'2026-03-02 09:15:00' received_at")
    got = {r.pattern: (r.line_count, r.hosts) for r in message_patterns(logs).collect()}
    assert got == {"INFO: took # of #": (2, 2), "x\n Monday # March #": (1, 1)}
