"""Who stays: weekly completion funnels, weekly cohorts and the part of staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.times import week_start
from lectern.operators.joins import bounded_broadcast

# Percents of a course whose passing is counted.
BOUNDS = (25, 50, 90)


def weekly_funnel(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course and week: viewers who started the course and who passed each
    bound of completion in that week.

    A user passes a bound with a certain number of distinct chapters, so the
    week is found by position in the sorted weeks of their first plays. These
    lists are no longer than the course has chapters."""
    catalog = chapters.select("chapter_id", "course_id").distinct()
    totals = catalog.groupBy("course_id").agg(F.count("*").alias("total"))
    first = (views.dropna(subset=["user_id", "chapter_id", "viewed_at"])
             .groupBy("user_id", "chapter_id").agg(week_start(F.min("viewed_at")).alias("week")))
    weeks = (first.join(catalog, "chapter_id").groupBy("course_id", "user_id")
             .agg(F.array_sort(F.collect_list("week")).alias("weeks")).join(totals, "course_id"))
    steps = [F.struct(F.lit("started").alias("step"), F.col("weeks")[0].alias("week"))]
    for bound in BOUNDS:
        needed = F.floor(F.col("total") * bound / 100).cast("int")
        steps.append(F.struct(F.lit(f"over_{bound}").alias("step"), F.get("weeks", needed).alias("week")))
    reached = weeks.select("course_id", F.inline(F.array(*steps))).where("week is not null")
    return reached.groupBy("course_id", "week").agg(*[
        F.count_if(F.col("step") == name).alias(name)
        for name in ["started", *(f"over_{bound}" for bound in BOUNDS)]])


def weekly_cohorts(views: DataFrame) -> DataFrame:
    """Viewers by the week of their first view, and how many of them have a view
    in each later week."""
    active = (views.dropna(subset=["user_id", "chapter_id", "viewed_at"])
              .groupBy("user_id").agg(F.collect_set(week_start("viewed_at")).alias("weeks")))
    counts = (active.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
              .groupBy("cohort", "week").agg(F.count("*").alias("viewers")))
    size = F.max(F.when(F.col("week") == F.col("cohort"), F.col("viewers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        "cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_since"), "cohort_size",
        "viewers", (F.col("viewers") / F.col("cohort_size")).alias("share"))


def staff_share(views: DataFrame, chapters: DataFrame, staff: DataFrame) -> DataFrame:
    """Per course: plays and played chapters, and the share that staff accounts have."""
    accounts = bounded_broadcast(staff.select("user_id").distinct().withColumn("is_staff", F.lit(1)))
    per_chapter = (views.select("user_id", "chapter_id").dropna().join(accounts, "user_id", "left")
                   .groupBy("chapter_id").agg(F.count("*").alias("n"), F.count("is_staff").alias("by_staff"))
                   .join(chapters.select("chapter_id", "course_id").distinct(), "chapter_id"))
    return per_chapter.groupBy("course_id").agg(
        F.sum("n").alias("plays"), F.sum("by_staff").alias("staff_plays"),
        (F.sum("by_staff") / F.sum("n")).alias("staff_play_share"),
        F.count("*").alias("chapters"), F.count_if(F.col("by_staff") > 0).alias("staff_chapters"),
        (F.count_if(F.col("by_staff") > 0) / F.count("*")).alias("staff_chapter_share"),
        F.count_if(F.col("n") > F.col("by_staff")).alias("chapters_without_staff"))
