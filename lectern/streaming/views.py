"""Streaming jobs over arriving chapter plays.

Files may land in any order, so no job drops rows behind a watermark. Resent
plays are recognised in the stored plays of the same arrival day: a resend
repeats all four columns, the arrival time included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.times import hour_start
from lectern.operators.joins import bounded_broadcast
from lectern.operators.merge import merge_progress
from lectern.session import scratch_path, spread
from lectern.sources.tables import Tables, stream_table
from lectern.streaming.keyed_table import KeyedTable, summed
from lectern.streaming.sinks import read_batches, run_until_drained

VIEW_COLUMNS = ["user_id", "chapter_id", "viewed_at", "ingested_at"]


def new_plays(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the plays of a micro-batch that no earlier batch has, and return them.

    They go to ``path``/batch=N by arrival day, and only the days that occur in
    the batch are searched. A replayed batch rewrites its own folder only."""
    rows = batch.select(*VIEW_COLUMNS).distinct().withColumn("arrival_day", F.to_date("ingested_at"))
    earlier = read_batches(batch.sparkSession, path, PLAY_SCHEMA).where(F.col("batch") < batch_id)
    earlier = earlier.join(rows.select("arrival_day").distinct(), "arrival_day", "left_semi").alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in [*VIEW_COLUMNS, "arrival_day"]]
    own = f"{path}/batch={batch_id}"
    (rows.alias("new").join(earlier, same, "left_anti")
     .write.mode("overwrite").partitionBy("arrival_day").parquet(own))
    return read_batches(batch.sparkSession, path, PLAY_SCHEMA).where(F.col("batch") == batch_id)


PLAY_SCHEMA = ("user_id bigint, chapter_id bigint, viewed_at timestamp_ntz, ingested_at timestamp_ntz, "
               "arrival_day date")


# -- exact resends --------------------------------------------------------------

def dedup_views(plays: DataFrame, output: str, checkpoint: str) -> None:
    """Append each play once to ``output``."""
    run_until_drained(plays, lambda batch, n: new_plays(batch, output, n) and None, checkpoint, "append")


def dedup_views_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Stream chapter_views, drop resent rows, return the deduplicated table."""
    work = work or scratch_path(spark, "dedup-views")
    dedup_views(stream_table(spark, base_dir, "chapter_views"), f"{work}/out", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out", PLAY_SCHEMA).select(*VIEW_COLUMNS)


# -- plays per event hour --------------------------------------------------------

def _ntz(value) -> "F.Column":
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hourly_partials(plays: DataFrame, output: str, checkpoint: str,
                    close_after_minutes: int = 60) -> None:
    """Count plays per event-time hour as plays arrive.

    A play is on time when it arrives at most ``close_after_minutes`` after
    the end of its viewed_at hour -- that is when the hour closes -- and late
    otherwise. Each micro-batch N writes, under ``output``:

    * ``plays/batch=N``: the batch's plays that are not resends;
    * ``partials/batch=N``: per (hour, user) on-time and late plays of the batch;
    * ``marks/batch=N``: the latest arrival time seen so far;
    * ``closed/batch=N``: the hours that closed with this batch (their close
      time passed between the previous mark and this one), each with its
      plays and viewers, so every hour is emitted once. An hour whose on-time
      plays land in a later file is emitted again; its latest row counts.

    A replayed batch rewrites its own folders only."""
    start = hour_start("viewed_at")
    close = F.expr(f"INTERVAL {60 + close_after_minutes} MINUTES")

    def write(plays_batch: DataFrame, batch_id: int) -> None:
        spark = plays_batch.sparkSession
        batch = (new_plays(plays_batch, f"{output}/plays", batch_id).where(F.col("viewed_at").isNotNull())
                 .select(start.alias("window_start"), "user_id", "ingested_at")
                 .withColumn("_late", F.col("ingested_at") > F.col("window_start") + close))
        batch.persist()
        try:
            (batch.groupBy("window_start", "user_id")
             .agg(F.count(F.when(~F.col("_late"), 1)).alias("on_time"),
                  F.count(F.when(F.col("_late"), 1)).alias("late"))
             .write.mode("overwrite").parquet(f"{output}/partials/batch={batch_id}"))
            arrived = batch.agg(F.max("ingested_at")).first()[0]
        finally:
            batch.unpersist()
        marks = read_batches(spark, f"{output}/marks", "arrived_until timestamp_ntz")
        previous = marks.where(F.col("batch") < batch_id).agg(F.max("arrived_until")).first()[0]
        mark = max(x for x in (previous, arrived) if x is not None) if (previous or arrived) else None
        spark.createDataFrame([(mark,)], "arrived_until timestamp_ntz") \
            .write.mode("overwrite").parquet(f"{output}/marks/batch={batch_id}")
        if mark is None or arrived is None:
            # nothing arrived: no hour can have closed since the last mark
            return
        closes = F.col("window_start") + close
        partials = read_batches(spark, f"{output}/partials", PARTIAL_SCHEMA).where(
            (F.col("batch") <= batch_id) & (closes <= _ntz(mark)))
        # Hours that closed with this batch, and closed ones that older files have added to.
        fresh = (F.col("batch") == batch_id) & (F.col("on_time") > 0)
        fresh = fresh | (F.lit(True) if previous is None else closes > _ntz(previous))
        hours = partials.where(fresh).select("window_start").distinct()
        (hourly_report(partials.join(bounded_broadcast(hours), "window_start", "left_semi"))
         .write.mode("overwrite").parquet(f"{output}/closed/batch={batch_id}"))
    run_until_drained(plays, write, checkpoint, "append")


PARTIAL_SCHEMA = "window_start timestamp_ntz, user_id bigint, on_time bigint, late bigint"


def hourly_report(partials: DataFrame) -> DataFrame:
    """One row per hour window from per-batch partials. A busy hour's users are dealt over many tasks."""
    users = (spread(partials, "window_start", "user_id").groupBy("window_start", "user_id")
             .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late")))
    return (users.groupBy("window_start")
            .agg(F.sum("on_time").cast("bigint").alias("plays"),
                 F.sum("late").cast("bigint").alias("late_plays"),
                 F.count(F.when(F.col("on_time") > 0, F.col("user_id"))).alias("viewers"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "plays", "late_plays", "viewers"))


def views_per_hour_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Plays per event-time hour from the arriving plays; plays arriving more
    than an hour after their hour ended are counted apart as late. Returns
    the current table over all partials (closed hours, hours still open,
    and late plays that arrived after an hour was emitted)."""
    work = work or scratch_path(spark, "views-per-hour")
    hourly_partials(stream_table(spark, base_dir, "chapter_views"), f"{work}/out", f"{work}/checkpoint")
    return hourly_report(read_batches(spark, f"{work}/out/partials", PARTIAL_SCHEMA))


# -- course progress ------------------------------------------------------------

PROGRESS_SCHEMA = ("course_id bigint, user_id bigint, seen array<bigint>, viewed bigint, total bigint, "
                   "percent double, score int")


def _progress(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, PROGRESS_SCHEMA, "user_id")


def progress_updates(plays: DataFrame, chapters: DataFrame, output: str, checkpoint: str) -> None:
    """Keep the progress of every (course, user) in a keyed table, with the chapters
    seen (at most those of the course). A micro-batch rewrites the buckets of its users."""
    table = _progress(plays.sparkSession, output)

    def merge(old: DataFrame, changes: DataFrame) -> DataFrame:
        return merge_progress(old, changes, chapters)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.update(batch.select("user_id", "chapter_id").dropna().distinct(), batch_id, merge)
    run_until_drained(plays, write, checkpoint, "append")


def progress_table(spark: SparkSession, output: str) -> DataFrame:
    """The current progress of every (course, user)."""
    return _progress(spark, output).rows().drop("seen")


def course_progress_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Per-user course progress kept current as plays arrive."""
    work = work or scratch_path(spark, "course-progress")
    t = Tables(spark, base_dir)
    progress_updates(stream_table(spark, base_dir, "chapter_views"), t.chapters,
                     f"{work}/out", f"{work}/checkpoint")
    return progress_table(spark, f"{work}/out")


# -- first plays ----------------------------------------------------------------

FIRST_VIEW_SCHEMA = "user_id bigint, chapter_id bigint, first_viewed_at timestamp_ntz, plays bigint"


def first_views(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed table of first plays under ``path``."""
    return KeyedTable(spark, path, FIRST_VIEW_SCHEMA, "user_id")


def first_view_updates(plays: DataFrame, output: str, checkpoint: str) -> None:
    """Keep, per (user, chapter), the earliest play time and the number of plays."""
    table = first_views(plays.sparkSession, output)
    merge = summed(["user_id", "chapter_id"], first_viewed_at=F.min, plays=F.sum)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.dropna(subset=["user_id", "chapter_id"]).groupBy("user_id", "chapter_id")
                  .agg(F.min("viewed_at").alias("first_viewed_at"), F.count("*").alias("plays")))
        table.update(counts, batch_id, merge)
    run_until_drained(plays, write, checkpoint, "append")


def chapter_first_views_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """First play time and play count per (user, chapter), upserted as plays arrive."""
    work = work or scratch_path(spark, "first-views")
    first_view_updates(stream_table(spark, base_dir, "chapter_views"), f"{work}/out", f"{work}/checkpoint")
    return first_views(spark, f"{work}/out").rows()
