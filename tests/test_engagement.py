"""Course ranking on small hand-built tables, including the score-band
boundaries and the rows the joins drop."""

from pyspark.sql import functions as F

from lectern.operators import engagement as eng

VIEWS = "user_id bigint, chapter_id bigint"
CHAPTERS = "chapter_id bigint, course_id bigint"
COURSES = "course_id bigint, title string"


def small_course_tables(spark):
    views = spark.createDataFrame([(7, 1), (7, 2), (7, 2), (7, 3), (8, 5), (7, 10), (9, 11), (9, 12), (9, 13)], VIEWS)
    chapters = spark.createDataFrame(
        [(c, 1) for c in range(1, 5)] + [(5, 2)] + [(c, 3) for c in range(10, 20)], CHAPTERS)
    courses = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], COURSES)
    return views, chapters, courses


def test_small_course_progress_and_ranking(spark):
    views, chapters, courses = small_course_tables(spark)
    progress = {(r.course_id, r.user_id): (r.viewed, r.total, r.score)
                for r in eng.course_progress(views, chapters).collect()}
    assert progress == {(1, 7): (3, 4, 4), (2, 8): (1, 1, 10), (3, 7): (1, 10, 0), (3, 9): (3, 10, 2)}
    ranking = [tuple(r) for r in eng.course_ranking(views, chapters, courses).collect()]
    assert ranking == [(3, "C", 2), (1, "A", 4), (2, "B", 10)]


def boundary_tables(spark):
    users = [1, 5, 6, 9, 10, 11, 17, 18, 19, 20]
    views = [(u, c) for u in users for c in range(1, u + 1)]
    views += [(1, 1), (1, 31), (1, 999), (None, 1), (2, None)]
    chapters = [(c, 1) for c in range(1, 21)] + [(21, 2), (31, 3)]
    return (spark.createDataFrame(views, VIEWS), spark.createDataFrame(chapters, CHAPTERS),
            spark.createDataFrame([(1, "A"), (2, "B")], COURSES))


def test_boundaries_score_zero_and_joins_drop_rows(spark):
    views, chapters, courses = boundary_tables(spark)
    scores = {r.user_id: r.score for r in eng.course_progress(views, chapters).where("course_id = 1").collect()}
    assert scores == {1: 0, 5: 0, 6: 2, 9: 2, 10: 0, 11: 4, 17: 4, 18: 0, 19: 10, 20: 10}
    assert [tuple(r) for r in eng.course_ranking(views, chapters, courses).collect()] == [(1, "A", 32)]


def test_inclusive_bands_option(spark):
    views, chapters, courses = boundary_tables(spark)
    scores = {r.user_id: r.score
              for r in eng.course_progress(views, chapters, inclusive=True).where("course_id = 1").collect()}
    assert scores[5] == 2 and scores[10] == 4 and scores[18] == 10


def test_repeated_views_and_repartitioning_change_nothing(spark):
    views, chapters, courses = boundary_tables(spark)
    base = [tuple(r) for r in eng.course_ranking(views, chapters, courses).collect()]
    repeated = views.unionByName(views).unionByName(views.where("user_id = 6"))
    assert [tuple(r) for r in eng.course_ranking(repeated, chapters, courses).collect()] == base
    shuffled = views.repartition(7, "chapter_id")
    assert [tuple(r) for r in eng.course_ranking(shuffled, chapters, courses).collect()] == base


def test_repeated_title_rows_give_one_row_and_distinct_titles_two(spark):
    views, chapters, _ = small_course_tables(spark)
    courses = spark.createDataFrame([(1, "A"), (1, "A"), (2, "B"), (2, "B "), (3, "")], COURSES)
    got = [tuple(r) for r in eng.course_ranking(views, chapters, courses).collect()]
    assert got == [(3, "", 2), (1, "A", 4), (2, "B", 10), (2, "B ", 10)]


def test_report_lines(spark):
    views, chapters, courses = small_course_tables(spark)
    lines = eng.ranking_report_lines(eng.course_ranking(views, chapters, courses))
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [(1, "(2,C)"), (2, "(4,A)"), (3, "(10,B)")]


def test_lookup_of_missing_course_is_empty(spark):
    _, chapters, _ = small_course_tables(spark)
    assert eng.chapter_count_lookup(chapters, 42).count() == 0
    assert eng.chapter_count_lookup(chapters, 3).first().chapter_count == 10
    assert eng.course_chapters(chapters, 2).select(F.collect_list("chapter_id")).first()[0] == [5]
