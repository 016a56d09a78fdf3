"""Course engagement: distinct views, progress per (course, user), scores,
and the course ranking.

The plan shape that scales: deduplicate plays on (user, chapter) with a
map-side partial aggregate first (resends and re-watches collapse before the
shuffle), attach the course through a join with the chapter catalog (Catalyst
broadcasts it when its measured size allows, otherwise it is a shuffle join
that adaptive execution splits if a chapter is hot), then count per
(course, user) and sum per course with partial aggregates. The hot intro
chapter and the staff accounts are spread because every shuffle key is
composite with the user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.scoring import percent, score_band


def valid_views(views: DataFrame) -> DataFrame:
    """Plays with both ids present, reduced to (user_id, chapter_id)."""
    return (views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
            .select("user_id", "chapter_id"))


def distinct_views(views: DataFrame) -> DataFrame:
    """The set of (user_id, chapter_id) pairs; times are ignored, so
    re-watches and resends count once. Known and unknown chapters alike."""
    return valid_views(views).distinct()


def chapter_courses(chapters: DataFrame) -> DataFrame:
    return chapters.select("chapter_id", "course_id")


def views_with_course(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Each distinct view joined to its chapter's course; unknown chapters
    drop out (inner join)."""
    return (distinct_views(views).join(chapter_courses(chapters), "chapter_id")
            .select("user_id", "chapter_id", "course_id"))


def chapter_counts(chapters: DataFrame, name: str = "chapter_count") -> DataFrame:
    """Chapters per course (every chapters row counts)."""
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias(name))


def course_chapters(chapters: DataFrame, course_id: int) -> DataFrame:
    """The chapters rows of one course."""
    return chapters.where(F.col("course_id") == F.lit(course_id)).select("chapter_id", "course_id")


def chapter_count_lookup(chapters: DataFrame, course_id: int) -> DataFrame:
    """One row with the chapter count of ``course_id``, none if it has no chapters."""
    return chapter_counts(course_chapters(chapters, course_id))


def viewed_per_course_user(course_views: DataFrame) -> DataFrame:
    """Distinct chapters seen per (course, user) from distinct course views."""
    return course_views.groupBy("course_id", "user_id").agg(F.count(F.lit(1)).alias("viewed"))


def with_totals_and_scores(viewed: DataFrame, chapters: DataFrame,
                           inclusive: bool = False) -> DataFrame:
    """Attach each course's chapter count and the completion score."""
    totals = chapter_counts(chapters, "total")
    return (viewed.join(totals, "course_id")
            .select("course_id", "user_id", "viewed", "total",
                    percent("viewed", "total").alias("percent"),
                    score_band("viewed", "total", inclusive).alias("score")))


def course_progress(views: DataFrame, chapters: DataFrame, inclusive: bool = False) -> DataFrame:
    """One row per (course, user) with a view: viewed, total, percent, score."""
    return with_totals_and_scores(
        viewed_per_course_user(views_with_course(views, chapters)), chapters, inclusive)


def course_scores(progress: DataFrame) -> DataFrame:
    """Summed score and number of viewers per viewed course."""
    return progress.groupBy("course_id").agg(
        F.sum("score").cast("bigint").alias("total_score"),
        F.count(F.lit(1)).alias("viewers"))


def titled_scores(scores: DataFrame, courses: DataFrame) -> DataFrame:
    """Scores of courses with a title row, one row per distinct verbatim title."""
    titles = courses.select("course_id", "title").distinct()
    return scores.join(titles, "course_id").select("course_id", "title", "total_score")


def rank_courses(scores: DataFrame, courses: DataFrame) -> DataFrame:
    """The course ranking: lowest total score first, ties by course id."""
    return titled_scores(scores, courses).orderBy("total_score", "course_id", "title")


def course_ranking(views: DataFrame, chapters: DataFrame, courses: DataFrame,
                   inclusive: bool = False) -> DataFrame:
    """End-to-end ranking of titled courses from plays, chapters and titles."""
    return rank_courses(course_scores(course_progress(views, chapters, inclusive)), courses)


def lowest_scoring(views: DataFrame, chapters: DataFrame, courses: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` rows of the ranking (top-k, planned as TakeOrderedAndProject)."""
    return (titled_scores(course_scores(course_progress(views, chapters)), courses)
            .orderBy("total_score", "course_id", "title").limit(k))


def ranking_report_lines(ranking: DataFrame) -> DataFrame:
    """(line_no, "(score,title)") with line_no the 1-based place in ranking
    order (total_score, then course_id)."""
    from lectern.operators.keyed import global_position
    lines = ranking.select(
        "total_score", "course_id", "title",
        F.concat(F.lit("("), F.col("total_score").cast("string"), F.lit(","),
                 F.col("title"), F.lit(")")).alias("report_line"))
    return (global_position(lines, ["total_score", "course_id", "title"], "line_no")
            .select("line_no", "report_line"))
