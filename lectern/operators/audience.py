"""When viewers watch: concurrency, outages, how long they stay, and the ways they take.

A busy course is never handled by one task: its viewers, hours or positions are
part of every key that rows are grouped by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.times import hour_start
from lectern.operators.joins import bounded_broadcast
from lectern.session import spread, stored

PLAY = ["user_id", "chapter_id", "viewed_at"]
# Rows of a course and a path that may be sent to every executor.
MAX_BROADCAST_ROWS = 500_000


def _minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {n} MINUTES")


def course_plays(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(course_id, user_id, chapter_id, viewed_at) of complete plays of known chapters, each once."""
    catalog = chapters.select("chapter_id", "course_id").distinct()
    return views.select(*PLAY).dropna().distinct().join(catalog, "chapter_id").select(
        "course_id", "user_id", "chapter_id", "viewed_at")


def peak_concurrency(views: DataFrame, chapters: DataFrame, minutes: int = 30) -> DataFrame:
    """Per course, the most users who watch it at one moment, and the first such moment.

    A play counts for ``minutes`` from its start. A user's plays that touch make one
    stay, which adds one viewer at its start and takes one away at its end. The
    running sum of these changes is made within each hour. Only the highest sum of
    each hour goes on, and the sum of all hours before is added to it.
    """
    in_order = Window.partitionBy("course_id", "user_id").orderBy("viewed_at")
    catalog = chapters.select("chapter_id", "course_id").distinct()
    plays = views.select(*PLAY).dropna().join(catalog, "chapter_id").select("course_id", "user_id", "viewed_at")
    plays = spread(plays, "course_id", "user_id").distinct()
    end = F.col("viewed_at") + _minutes(minutes)
    near = (plays.withColumn("before", F.lag(end).over(in_order))
            .withColumn("after", F.lead("viewed_at").over(in_order)))
    begins = F.col("before").isNull() | (F.col("before") < F.col("viewed_at"))
    leaves = F.col("after").isNull() | (F.col("after") > end)
    changes = near.select("course_id", F.inline(F.array(
        F.struct(F.col("viewed_at").alias("at"), begins.cast("long").alias("change")),
        F.struct(end.alias("at"), (-leaves.cast("long")).alias("change")))))
    changes = (spread(changes.where("change != 0").withColumn("hour", hour_start("at")), "course_id", "hour")
               .groupBy("course_id", "hour", "at").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("course_id", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = changes.withColumn("inside", F.sum("change").over(so_far)).groupBy("course_id", "hour").agg(
        F.sum("change").alias("net"), F.max("inside").alias("most"),
        F.min_by("at", F.struct(-F.col("inside"), "at")).alias("at"))
    earlier = Window.partitionBy("course_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    viewers = hours.select("course_id", "at", (
        F.col("most") + F.coalesce(F.sum("net").over(earlier), F.lit(0))).alias("viewers"))
    return viewers.groupBy("course_id").agg(
        F.max("viewers").alias("peak_viewers"), F.min_by("at", F.struct(-F.col("viewers"), "at")).alias("peak_at"))


def host_outages(logs: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Runs of FATAL lines of a host: host, outage_start, outage_end and fatal_lines.

    A run goes on while lines follow within ``gap_minutes``, and ends that long after its last.
    """
    fatal = (logs.where(F.col("line").startswith("FATAL:")).groupBy("host", F.col("received_at").alias("at"))
             .agg(F.count("*").alias("n")))
    in_order = Window.partitionBy("host").orderBy("at")
    first = F.lag("at").over(in_order)
    begins = F.when(first.isNull() | (F.col("at") > first + _minutes(gap_minutes)), F.col("at"))
    return (fatal.withColumn("begins", begins)
            .withColumn("outage_start", F.last("begins", ignorenulls=True).over(in_order))
            .groupBy("host", "outage_start")
            .agg((F.max("at") + _minutes(gap_minutes)).alias("outage_end"), F.sum("n").alias("fatal_lines")))


def overlapping(left: DataFrame, right: DataFrame, left_span: tuple[str, str], right_span: tuple[str, str],
                hours: int = 1) -> DataFrame:
    """Every pair of rows whose spans of time share a moment, ends included, once.

    Spans are laid over bins of some ``hours`` and joined by bin. A pair that shares
    several bins is kept in the first of them. Columns must have different names.
    """
    seconds = 3600 * hours
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")

    def number(at: str) -> Column:
        return F.floor(F.timestamp_diff("SECOND", epoch, F.col(at)) / seconds)

    def binned(df: DataFrame, span: tuple[str, str]) -> DataFrame:
        return df.withColumn("bin", F.explode(F.sequence(number(span[0]), number(span[1]))))

    first = F.greatest(number(left_span[0]), number(right_span[0]))
    pairs = binned(left, left_span).join(binned(right, right_span), "bin")
    return pairs.where((F.col("bin") == first) & (F.col(left_span[0]) <= F.col(right_span[1]))
                       & (F.col(right_span[0]) <= F.col(left_span[1]))).drop("bin")


def outage_impact(outages: DataFrame, hits: DataFrame) -> DataFrame:
    """Per outage: the sessions it hit, their viewers, and those that ended by its end."""
    found = hits.groupBy("host", "outage_start").agg(
        F.count("*").alias("sessions"), F.count_distinct("user_id").alias("viewers"),
        F.count_if(F.col("session_end") <= F.col("outage_end")).alias("stopped"))
    return outages.join(found, ["host", "outage_start"], "left").fillna(0, ["sessions", "viewers", "stopped"]).select(
        "host", "outage_start", "outage_end", "fatal_lines", "sessions", "viewers", "stopped")


def survival_curve(views: DataFrame, chapters: DataFrame, idle_days: int = 14) -> DataFrame:
    """Product-limit estimate of how many days viewers stay with a course.

    Users are lost if they have been away for over ``idle_days`` before the latest
    play of all with at most 90 percent of the chapters seen. The others are
    counted as staying at least as long as they have been seen.
    """
    plays = stored(course_plays(views, chapters).groupBy("course_id", "user_id").agg(
        F.min("viewed_at").alias("first"), F.max("viewed_at").alias("last"),
        F.count_distinct("chapter_id").alias("seen")), "course-stays")
    totals = chapters.select("chapter_id", "course_id").distinct().groupBy("course_id").agg(
        F.count("*").alias("total"))
    latest = plays.agg(F.max("last").alias("latest"))
    away = F.col("last") + F.expr(f"INTERVAL {24 * idle_days} HOURS") < F.col("latest")
    days = F.floor(F.timestamp_diff("SECOND", F.col("first"), F.col("last")) / 86400).cast("int")
    stays = plays.join(totals, "course_id").join(F.broadcast(latest)).groupBy("course_id", days.alias("days")).agg(
        F.count("*").alias("users"), F.count_if(away & (10 * F.col("seen") <= 9 * F.col("total"))).alias("lost"))
    longest_first = Window.partitionBy("course_id").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("course_id").orderBy("days")
    at_risk = stays.withColumn("at_risk", F.sum("users").over(longest_first)).where("lost > 0")
    kept = F.product(1 - F.col("lost") / F.col("at_risk")).over(shortest_first)
    return at_risk.select("course_id", "days", "at_risk", "lost", kept.alias("survival"))


def common_paths(views: DataFrame, chapters: DataFrame, min_viewers: int = 10, min_share: float = 0.05) -> DataFrame:
    """Chapters that enough viewers of a course play one right after the other.

    A path can only be common if the paths without its first and without its last
    chapter are. So from each place where a common path of n chapters begins, one
    of n + 1 is tried if another of n begins at the next place, until none is left.
    All places of a user in a course stay together, so each user's paths are told
    apart where they are made, and only counts are moved.
    """
    in_order = Window.partitionBy("course_id", "user_id").orderBy("viewed_at", "chapter_id")
    plays = course_plays(views, chapters).withColumn("before", F.lag("chapter_id").over(in_order))
    steps = stored(plays.where("before is null or before != chapter_id").select(
        "course_id", "user_id", F.row_number().over(in_order).alias("place"),
        F.col("chapter_id").cast("string").alias("path")), "course-steps")
    needed = stored(steps.groupBy("course_id").agg(F.count_distinct("user_id").alias("audience")), "audiences")
    share = F.col("viewers") / F.col("audience")

    def common(paths: DataFrame, n: int) -> DataFrame:
        viewers = (paths.select("course_id", "user_id", "path").distinct()
                   .groupBy("course_id", "path").agg(F.count("*").alias("viewers")))
        return stored(viewers.join(needed, "course_id").where(
            (F.col("viewers") >= min_viewers) & (share >= min_share)).select(
            "course_id", "path", F.lit(n).alias("chapters"), "viewers", share.alias("share")), "common-paths")

    by_place = Window.partitionBy("course_id", "user_id").orderBy("place")
    following = F.when(F.lead("place").over(by_place) == F.col("place") + 1, F.lead("path").over(by_place))
    longer, found, n = steps, [common(steps, 1)], 1
    while not found[-1].isEmpty():
        kept = bounded_broadcast(found[-1].select("course_id", "path"), MAX_BROADCAST_ROWS)
        steps = stored(longer.join(kept, ["course_id", "path"]), "course-steps")
        longer = (steps.withColumn("next_path", following).where("next_path is not null").select(
            "course_id", "user_id", "place",
            F.concat_ws(" ", "path", F.substring_index("next_path", " ", -1)).alias("path")))
        n += 1
        found.append(common(longer, n))
    out = found[1] if n > 1 else found[0]
    for paths in found[2:]:
        out = out.unionByName(paths)
    return out
