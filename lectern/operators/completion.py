"""What viewers do after completing a course, and how its total score came about.

Both start from the first play of each (user, chapter), so repeated plays change
nothing and are gone before the first shuffle of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.scoring import score_band
from lectern.operators.engagement import chapter_counts, chapter_courses, rank_courses


def first_plays(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(user_id, course_id, chapter_id, first_at) for the chapters each user has seen."""
    known = views.select("user_id", "chapter_id", "viewed_at").dropna()
    return (known.groupBy("user_id", "chapter_id").agg(F.min("viewed_at").alias("first_at"))
            .join(chapter_courses(chapters), "chapter_id")
            .select("user_id", "course_id", "chapter_id", "first_at"))


def next_courses(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per completed course and the course its viewers start next: viewers, completions, share.

    A course is completed with the first play that brings a user over 90 percent
    of its chapters. The next course is the one started first after that, the
    lowest id of several. One pass over a user's starts and completions, latest
    first, finds it: there are at most two for each course, also for an account
    that has seen everything.
    """
    times = F.sort_array(F.collect_list("first_at"))
    needed = F.floor(F.col("total") * 9 / 10).cast("int") + 1
    courses = (first_plays(views, chapters).groupBy("user_id", "course_id").agg(times.alias("times"))
               .join(chapter_counts(chapters, "total"), "course_id")
               .select("user_id", "course_id", F.col("times")[0].alias("started"),
                       F.get("times", needed - 1).alias("completed")))
    events = courses.select("user_id", "course_id", F.explode(F.array(
        F.struct(F.col("started").alias("at"), F.lit(True).alias("starts")),
        F.struct(F.col("completed").alias("at"), F.lit(False).alias("starts")))).alias("e")).select(
        "user_id", "course_id", "e.*").where("at is not null")
    # Completions come before starts of the same moment, which are not later than they.
    later = (Window.partitionBy("user_id").orderBy(F.desc("at"), "starts")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.min(F.when(F.col("starts"), F.struct("at", "course_id"))).over(later)
    went_on = (events.withColumn("following", following["course_id"]).where("not starts")
               .groupBy("course_id", F.col("following").alias("next_course_id"))
               .agg(F.count("*").alias("viewers")))
    return (went_on.withColumn("completions", F.sum("viewers").over(Window.partitionBy("course_id")))
            .where("next_course_id is not null")
            .withColumn("share", F.col("viewers") / F.col("completions")))


def score_history(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """One row per course and longest run of days with the same total score.

    A user's score changes only on days with chapters new to them. These changes
    are summed per course and day, so that the running total goes over at most one
    row a day. ``valid_to`` is null for the latest run.
    """
    by_day = (first_plays(views, chapters)
              .groupBy("course_id", "user_id", F.to_date("first_at").alias("day"))
              .agg(F.count("*").alias("new_chapters")))
    own = Window.partitionBy("course_id", "user_id").orderBy("day")
    scored = (by_day.withColumn("viewed", F.sum("new_chapters").over(own))
              .join(chapter_counts(chapters, "total"), "course_id")
              .withColumn("score", score_band("viewed", "total"))
              .withColumn("change", F.col("score") - F.lag("score", 1, 0).over(own)))
    days = Window.partitionBy("course_id").orderBy("day")
    return (scored.groupBy("course_id", "day").agg(F.sum("change").alias("change"))
            .withColumn("total_score", F.sum("change").over(days))
            .withColumn("no", F.row_number().over(days))
            .where("change != 0 or no = 1")
            .select("course_id", F.col("day").alias("valid_from"),
                    F.date_sub(F.lead("day").over(days), 1).alias("valid_to"), "total_score"))


def ranking_on(history: DataFrame, courses: DataFrame, day: str) -> DataFrame:
    """The course ranking as it was at the end of a day, from the stored score history."""
    then = history.where((F.col("valid_from") <= F.lit(day).cast("date"))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day).cast("date"))))
    return rank_courses(then, courses)
