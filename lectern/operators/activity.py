"""Viewing activity over time: daily, hourly, weekly, lateness, first views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.scoring import percent, score_band
from lectern.functions.times import seconds_between, week_start
from lectern.operators.engagement import chapter_counts, chapter_courses

LATE_SECONDS = 3600


def timed(views: DataFrame) -> DataFrame:
    return views.where(F.col("viewed_at").isNotNull())


def daily_active_viewers(views: DataFrame) -> DataFrame:
    """Per calendar day of viewed_at: plays (all rows) and distinct users."""
    return (timed(views).groupBy(F.to_date("viewed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("user_id").alias("viewers")))


def course_daily_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per (course, day): plays and distinct users, known chapters only."""
    v = (timed(views).where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
         .join(chapter_courses(chapters), "chapter_id"))
    return (v.groupBy("course_id", F.to_date("viewed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("user_id").alias("viewers")))


def hourly_profile(views: DataFrame) -> DataFrame:
    """Plays by ISO weekday (1 = Monday) and hour of day."""
    weekday = ((F.dayofweek("viewed_at") + 5) % 7 + 1).cast("int")
    return (timed(views).groupBy(weekday.alias("weekday"), F.hour("viewed_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def late_view_audit(views: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per event day: rows, rows arriving more than ``late_seconds`` late,
    and the largest delay in seconds."""
    delay = seconds_between("ingested_at", "viewed_at")
    return (timed(views).select(F.to_date("viewed_at").alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("delay") > late_seconds, 1)).alias("late_rows"),
                 F.max("delay").alias("max_delay_seconds")))


def first_views(views: DataFrame) -> DataFrame:
    """Per (user, chapter): earliest non-null viewed_at and plays (all rows)."""
    return (views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
            .groupBy("user_id", "chapter_id")
            .agg(F.min("viewed_at").alias("first_viewed_at"),
                 F.count(F.lit(1)).alias("plays")))


def weekly_scores(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per ISO week (its Monday), course and user: the completion score of
    that week's distinct views alone; summed per (week, course)."""
    week = week_start("viewed_at")
    v = (timed(views).where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
         .select(week.alias("week"), "user_id", "chapter_id").distinct()
         .join(chapter_courses(chapters), "chapter_id"))
    viewed = v.groupBy("week", "course_id", "user_id").agg(F.count(F.lit(1)).alias("viewed"))
    totals = chapter_counts(chapters, "total")
    scored = viewed.join(totals, "course_id").select(
        "week", "course_id", "user_id", percent().alias("percent"), score_band().alias("score"))
    return scored.groupBy("week", "course_id").agg(F.sum("score").cast("bigint").alias("total_score"))
