"""Merging newly arrived plays into a stored course-progress table.

The stored table keeps, per (course, user), the set of distinct chapters
seen, so a merge is exact: a full outer join on (course, user) with the new
batch's sets, a set union, and the recomputed progress columns. Merging the
same batch twice leaves the table unchanged (the union is idempotent). Only
keys present in the batch change; the join shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.scoring import percent, score_band
from lectern.operators.engagement import chapter_counts, views_with_course

STATE_COLUMNS = ["course_id", "user_id", "seen", "viewed", "total", "percent", "score"]


def seen_sets(plays: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, user_id, seen) from plays: ascending distinct chapters."""
    return (views_with_course(plays, chapters).groupBy("course_id", "user_id")
            .agg(F.array_sort(F.collect_list("chapter_id")).alias("seen")))


def _scored(sets: DataFrame, chapters: DataFrame) -> DataFrame:
    totals = chapter_counts(chapters, "total")
    return (sets.withColumn("viewed", F.size("seen").cast("bigint")).join(totals, "course_id")
            .select("course_id", "user_id", "seen", "viewed", "total",
                    percent().alias("percent"), score_band().alias("score")))


def progress_state(plays: DataFrame, chapters: DataFrame) -> DataFrame:
    """A progress table (with its chapter sets) built from plays."""
    return _scored(seen_sets(plays, chapters), chapters)


def merge_progress(existing: DataFrame, new_plays: DataFrame, chapters: DataFrame) -> DataFrame:
    """Upsert the progress of ``new_plays`` into ``existing`` (a table made
    by ``progress_state`` or a previous merge)."""
    batch = seen_sets(new_plays, chapters).withColumnRenamed("seen", "_new")
    old = existing.select("course_id", "user_id", F.col("seen").alias("_old"))
    union = (old.join(batch, ["course_id", "user_id"], "full")
             .select("course_id", "user_id",
                     F.array_sort(F.array_union(F.coalesce("_old", F.array().cast("array<bigint>")),
                                                F.coalesce("_new", F.array().cast("array<bigint>"))))
                     .alias("seen")))
    return _scored(union, chapters)
