"""Validation reports over the ranking inputs: one (check_name, count) row
per check, computed in as few passes as possible (the per-row checks share
one aggregate) and unpivoted with ``stack``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import seconds_between


def _unpivot(row: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return row.select(F.expr(f"stack({len(names)}, {pairs}) AS (check_name, count)"))


def _known_chapters(chapters: DataFrame) -> DataFrame:
    return chapters.select("chapter_id", F.lit(True).alias("_known")).distinct()


def _repeats(df: DataFrame, name: str) -> DataFrame:
    """Rows minus distinct rows, as one aggregate: sum of (copies - 1)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias(name)))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def view_quality(views: DataFrame, chapters: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """rows, null ids and times, unknown chapters, exact repeats, late rows and
    rows that arrived before they were viewed."""
    v = views.join(_known_chapters(chapters), "chapter_id", "left")
    delay = seconds_between("ingested_at", "viewed_at")
    names = ["rows", "null_user_id", "null_chapter_id", "null_viewed_at", "unknown_chapter",
             "late_rows", "arrived_before_viewed"]
    per_row = v.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("null_user_id"),
        F.count(F.when(F.col("chapter_id").isNull(), 1)).alias("null_chapter_id"),
        F.count(F.when(F.col("viewed_at").isNull(), 1)).alias("null_viewed_at"),
        F.count(F.when(F.col("chapter_id").isNotNull() & F.col("_known").isNull(), 1)).alias("unknown_chapter"),
        F.count(F.when(F.col("viewed_at").isNotNull() & (delay > late_seconds), 1)).alias("late_rows"),
        F.count(F.when(F.col("ingested_at") < F.col("viewed_at"), 1)).alias("arrived_before_viewed"))
    repeats = _repeats(views.select("user_id", "chapter_id", "viewed_at", "ingested_at"), "exact_repeats")
    return _union_all([_unpivot(per_row, names), _unpivot(repeats, ["exact_repeats"])])


def ranking_join_audit(views: DataFrame, chapters: DataFrame, courses: DataFrame) -> DataFrame:
    """What the course ranking drops: plays with a null id, plays of unknown
    chapters, viewed courses without a title row, titled courses without a
    play, and repeated title rows."""
    both = F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()
    v = views.select("user_id", "chapter_id").join(_known_chapters(chapters), "chapter_id", "left")
    per_row = v.agg(
        F.count(F.when(~both, 1)).alias("null_ids"),
        F.count(F.when(both & F.col("_known").isNull(), 1)).alias("unknown_chapter_views"))
    viewed_courses = (views.where(both).select("chapter_id").distinct()
                      .join(chapters.select("chapter_id", "course_id"), "chapter_id")
                      .select("course_id").distinct())
    titled = courses.select("course_id").distinct()
    untitled = viewed_courses.join(titled, "course_id", "left_anti").agg(
        F.count(F.lit(1)).alias("viewed_untitled_courses"))
    unviewed = titled.join(viewed_courses, "course_id", "left_anti").agg(
        F.count(F.lit(1)).alias("unviewed_titled_courses"))
    repeats = _repeats(courses.select("course_id", "title"), "repeated_title_rows")
    return _union_all([
        _unpivot(per_row, ["null_ids", "unknown_chapter_views"]),
        _unpivot(untitled, ["viewed_untitled_courses"]),
        _unpivot(unviewed, ["unviewed_titled_courses"]),
        _unpivot(repeats, ["repeated_title_rows"])])


def course_title_audit(courses: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course id of either table with a problem: title rows, distinct
    titles, padded or empty titles, whether it has chapters."""
    t = courses.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("title_rows"),
        F.count_distinct("title").alias("distinct_titles"),
        F.max(F.col("title") != F.trim("title")).alias("padded"),
        F.max(F.col("title") == "").alias("empty"))
    c = chapters.select("course_id").distinct().withColumn("has_chapters", F.lit(True))
    j = t.join(c, "course_id", "full")
    out = j.select(
        "course_id",
        F.coalesce("title_rows", F.lit(0)).cast("bigint").alias("title_rows"),
        F.coalesce("distinct_titles", F.lit(0)).cast("bigint").alias("distinct_titles"),
        F.coalesce("padded", F.lit(False)).alias("padded"),
        F.coalesce("empty", F.lit(False)).alias("empty"),
        F.coalesce("has_chapters", F.lit(False)).alias("has_chapters"))
    return out.where((F.col("title_rows") != 1) | F.col("padded") | F.col("empty") | ~F.col("has_chapters"))


def plays_by_source(exported: DataFrame, recorded: DataFrame) -> DataFrame:
    """Per (user_id, chapter_id): exported lines and distinct recorded plays. Both
    sources are counted in one aggregate, so no pair is lost or joined."""
    ids = ["user_id", "chapter_id"]
    lines = exported.select(*ids, F.lit(1).alias("exported"), F.lit(0).alias("recorded"))
    plays = recorded.dropna(subset=ids).distinct().select(*ids, F.lit(0), F.lit(1))
    return lines.union(plays).groupBy(*ids).agg(F.sum("exported").alias("exported_plays"),
                                                F.sum("recorded").alias("recorded_plays"))
