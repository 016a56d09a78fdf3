"""Course-engagement jobs over a folder of tables.

Every job reads the catalog (courses, chapters) and the plays
(chapter_views) with explicit schemas and composes operators from
``lectern.operators``. Parameters that pick one course or a k default to the
values named in each docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.scoring import band_name, band_score
from lectern.operators import engagement as eng
from lectern.operators.graph import bipartite_components
from lectern.operators.keyed import collect_sorted_by_key, salted_key_counts
from lectern.operators.pairs import pair_sums
from lectern.sources.sinks import write_ordered_report
from lectern.sources.tables import Tables
from lectern.session import scratch_path, stored


def course_engagement_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titled courses ranked by the summed completion scores of their
    viewers, lowest first (course_id, title, total_score)."""
    t = Tables(spark, base_dir)
    return eng.course_ranking(t.chapter_views, t.chapters, t.courses)


def distinct_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (user_id, chapter_id) plays, known and unknown chapters alike."""
    return eng.distinct_views(Tables(spark, base_dir).chapter_views)


def views_with_course(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct views of known chapters with the chapter's course."""
    t = Tables(spark, base_dir)
    return eng.views_with_course(t.chapter_views, t.chapters)


def course_chapter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chapters per course."""
    return eng.chapter_counts(Tables(spark, base_dir).chapters)


def user_course_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (course, user): distinct chapters seen, chapters, percent, score."""
    t = Tables(spark, base_dir)
    return eng.course_progress(t.chapter_views, t.chapters)


def course_score_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed score and viewers per viewed course, titled or not."""
    t = Tables(spark, base_dir)
    return eng.course_scores(eng.course_progress(t.chapter_views, t.chapters))


def course_ranking_report(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The ranking as "(score,title)" report lines. Writes them in order to a
    text folder (``output``, or a new folder under the checkpoint root) and
    returns (line_no, report_line)."""
    lines = eng.ranking_report_lines(course_engagement_ranking(spark, base_dir))
    write_ordered_report(lines, output or scratch_path(spark, "course-ranking-report"), ["line_no"])
    return lines


def course_chapters(spark: SparkSession, base_dir: str, course_id: int = 1) -> DataFrame:
    """The chapters of one course (default course 1)."""
    return eng.course_chapters(Tables(spark, base_dir).chapters, course_id)


def course_chapter_count_lookup(spark: SparkSession, base_dir: str, course_id: int = 4) -> DataFrame:
    """Chapter count of one course (default course 4); no row without chapters."""
    return eng.chapter_count_lookup(Tables(spark, base_dir).chapters, course_id)


def lowest_scoring_courses(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k (default 5) titled courses with the lowest total score."""
    t = Tables(spark, base_dir)
    return eng.lowest_scoring(t.chapter_views, t.chapters, t.courses, k)


def chapters_seen_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewer, the ascending distinct chapters played and their number."""
    views = eng.valid_views(Tables(spark, base_dir).chapter_views)
    return collect_sorted_by_key(views, "user_id", "chapter_id", "chapters", "chapter_count")


def salted_chapter_play_counts(spark: SparkSession, base_dir: str, buckets: int = 32) -> DataFrame:
    """Plays and distinct players per chapter (null chapter included), with
    each chapter's rows spread over ``buckets`` salted partial groups."""
    views = Tables(spark, base_dir).chapter_views.select("chapter_id", "user_id")
    return salted_key_counts(views, "chapter_id", buckets, distinct_of="user_id") \
        .select("chapter_id", F.col("rows").alias("plays"), F.col("distinct").alias("players"))


def score_band_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """(course, user) pairs per completion band, exact boundaries separate."""
    t = Tables(spark, base_dir)
    p = eng.course_progress(t.chapter_views, t.chapters)
    return (p.groupBy(band_name().alias("band")).agg(F.count(F.lit(1)).alias("pairs"))
            .withColumn("score", band_score("band")))


def user_completed_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the ascending courses completed beyond 90 percent."""
    t = Tables(spark, base_dir)
    p = eng.course_progress(t.chapter_views, t.chapters)
    done = p.where(F.col("viewed") * 100 > F.col("total") * 90)
    return collect_sorted_by_key(done, "user_id", "course_id", "courses", "completed")


def top_courses_by_viewers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k (default 10) courses with the most distinct viewers, ties by
    course id, with their smallest title (null without a title row)."""
    t = Tables(spark, base_dir)
    pairs = eng.viewed_per_course_user(eng.views_with_course(t.chapter_views, t.chapters))
    top = (pairs.groupBy("course_id").agg(F.count(F.lit(1)).alias("viewers"))
           .orderBy(F.desc("viewers"), "course_id").limit(k))
    titles = t.courses.groupBy("course_id").agg(F.min("title").alias("title"))
    return (top.join(titles, "course_id", "left").select("course_id", "title", "viewers")
            .orderBy(F.desc("viewers"), "course_id"))


def approx_course_viewers(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewers per course from a HyperLogLog++ sketch per
    course (relative standard deviation ``rsd``). Plays are not deduplicated
    first: the sketch ignores repeats and its partial aggregates are small,
    so the only shuffle carries one sketch per course per task."""
    t = Tables(spark, base_dir)
    v = eng.valid_views(t.chapter_views).join(eng.chapter_courses(t.chapters), "chapter_id")
    return v.groupBy("course_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_viewers"))


def completion_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per course: number of (course, user) pairs and approximate 50th and
    90th percentiles of their completion percent (rank error at most
    pairs / ``accuracy``), from mergeable quantile sketches."""
    t = Tables(spark, base_dir)
    p = eng.course_progress(t.chapter_views, t.chapters)
    q = F.percentile_approx("percent", [0.5, 0.9], accuracy)
    return (p.groupBy("course_id").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
            .select("course_id", "pairs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def course_dropoff_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every chapter of each viewed course, in chapter order: viewers of
    the chapter, viewers of the course and their ratio."""
    t = Tables(spark, base_dir)
    views = eng.distinct_views(t.chapter_views)
    chapter_viewers = views.groupBy("chapter_id").agg(F.count(F.lit(1)).alias("viewers"))
    course_viewers = (eng.viewed_per_course_user(views.join(eng.chapter_courses(t.chapters), "chapter_id"))
                      .groupBy("course_id").agg(F.count(F.lit(1)).alias("course_viewers")))
    from pyspark.sql import Window
    pos = t.chapters.select("chapter_id", "course_id", F.row_number().over(
        Window.partitionBy("course_id").orderBy("chapter_id")).cast("int").alias("position"))
    return (pos.join(course_viewers, "course_id").join(chapter_viewers, "chapter_id", "left")
            .select("course_id", "chapter_id", "position",
                    F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"), "course_viewers",
                    (F.coalesce("viewers", F.lit(0)) / F.col("course_viewers")).alias("share")))


def co_viewed_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unordered pairs of courses with at least one common viewer and how
    many. Viewers are counted in blocks of courses, so a viewer who played
    every course is spread over many tasks and no pair is shuffled."""
    t = Tables(spark, base_dir)
    viewed = stored(eng.viewed_per_course_user(eng.views_with_course(t.chapter_views, t.chapters))
                    .select("user_id", "course_id"), "viewed-courses")
    return pair_sums(viewed, "user_id", "course_id").select(
        F.col("course_id_a").alias("course_a"), F.col("course_id_b").alias("course_b"),
        F.col("total").alias("shared_viewers"))


def course_viewer_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courses grouped transitively through shared viewers: group_id is the
    smallest course id of the group, group_size its number of courses."""
    t = Tables(spark, base_dir)
    edges = (eng.viewed_per_course_user(eng.views_with_course(t.chapter_views, t.chapters))
             .select("user_id", "course_id"))
    groups = bipartite_components(edges, "user_id", "course_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("course_id", "group_id", "group_size")


def weekly_course_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Course scores computed separately within each ISO week of viewing
    (week = its Monday), for courses with a title row."""
    from lectern.operators.activity import weekly_scores
    t = Tables(spark, base_dir)
    titles = t.courses.select("course_id", "title").distinct()
    return (weekly_scores(t.chapter_views, t.chapters).join(titles, "course_id")
            .select("week", "course_id", "title", "total_score"))


def progress_merge(spark: SparkSession, base_dir: str, cutoff: str = "2026-03-01 00:00:00",
                   work: str | None = None) -> DataFrame:
    """Build the progress table from plays that arrived before ``cutoff``,
    store it, merge the plays from ``cutoff`` on into a new version, and
    return the merged progress rows."""
    from lectern.operators.merge import merge_progress, progress_state
    work = work or scratch_path(spark, "progress-merge")
    t = Tables(spark, base_dir)
    arrived = F.col("ingested_at") < F.to_timestamp_ntz(F.lit(cutoff))
    progress_state(t.chapter_views.where(arrived), t.chapters) \
        .write.mode("overwrite").parquet(f"{work}/v0")
    existing = spark.read.parquet(f"{work}/v0")
    merge_progress(existing, t.chapter_views.where(~arrived), t.chapters) \
        .write.mode("overwrite").parquet(f"{work}/v1")
    return spark.read.parquet(f"{work}/v1").select(
        "course_id", "user_id", "viewed", "total", "percent", "score")
