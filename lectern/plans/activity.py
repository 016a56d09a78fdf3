"""Viewing-activity jobs over time, validation reports, and the view-export
ingest with its end-to-end ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import activity as A
from lectern.operators import engagement as eng
from lectern.operators import quality as Q
from lectern.operators.graph import pagerank
from lectern.operators.sequences import sessions, transitions
from lectern.session import scratch_path
from lectern.sources.exports import bad_exports, parse_export_lines, valid_exports
from lectern.sources.sinks import write_ordered_report
from lectern.sources.tables import Tables


def daily_active_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays and distinct viewers per day of viewing."""
    return A.daily_active_viewers(Tables(spark, base_dir).chapter_views)


def course_daily_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays and distinct viewers per course and day."""
    t = Tables(spark, base_dir)
    return A.course_daily_views(t.chapter_views, t.chapters)


def hourly_view_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays by ISO weekday and hour of day."""
    return A.hourly_profile(Tables(spark, base_dir).chapter_views)


def late_view_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, late rows (over an hour) and largest delay per event day."""
    return A.late_view_audit(Tables(spark, base_dir).chapter_views)


def chapter_first_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (user, chapter): first play time and number of plays."""
    return A.first_views(Tables(spark, base_dir).chapter_views)


def _timed_plays(spark, base_dir) -> DataFrame:
    """Plays with ids and time present, exact repeated rows once."""
    v = Tables(spark, base_dir).chapter_views
    return (v.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull() &
                    F.col("viewed_at").isNotNull())
            .distinct().select("user_id", "chapter_id", "viewed_at"))


def viewing_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's plays grouped into sessions split by more than 30 idle
    minutes; exact repeated rows count once."""
    v = Tables(spark, base_dir).chapter_views
    plays = v.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull() &
                    F.col("viewed_at").isNotNull())
    return sessions(plays, gap_minutes, distinct_on=["user_id", "chapter_id", "viewed_at", "ingested_at"])


def chapter_transition_rank(spark: SparkSession, base_dir: str, damping: float = 0.85,
                            tolerance: float = 1e-7) -> DataFrame:
    """PageRank of chapters over the weighted next-chapter transitions of
    every user's plays."""
    edges = transitions(_timed_plays(spark, base_dir))
    return pagerank(edges, damping, tolerance).select(F.col("node").alias("chapter_id"), "rank")


def view_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality counts of the plays table."""
    t = Tables(spark, base_dir)
    return Q.view_quality(t.chapter_views, t.chapters)


def ranking_join_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the course ranking loses at each join."""
    t = Tables(spark, base_dir)
    return Q.ranking_join_audit(t.chapter_views, t.chapters, t.courses)


def course_title_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Course ids whose title rows need cleaning or that lack chapters or titles."""
    t = Tables(spark, base_dir)
    return Q.course_title_audit(t.courses, t.chapters)


def view_export_ingest(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Typed views from raw export lines. Writes the typed rows to
    ``output``/views and bad lines (file, line_no, line) to
    ``output``/quarantine, replacing both, so a rerun adds nothing twice.
    Returns the typed rows as written."""
    out = output or scratch_path(spark, "view-export-ingest")
    parsed = parse_export_lines(Tables(spark, base_dir).view_exports)
    valid_exports(parsed).write.mode("overwrite").parquet(f"{out}/views")
    bad_exports(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/views")


def course_ranking_from_exports(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The course ranking from raw export lines: bad lines go to
    ``output``/quarantine with their count in ``output``/bad_line_count, the
    ranking is written as an ordered report to ``output``/report and
    returned."""
    out = output or scratch_path(spark, "ranking-from-exports")
    t = Tables(spark, base_dir)
    parsed = parse_export_lines(t.view_exports)
    bad = bad_exports(parsed)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    quarantined.agg(F.count(F.lit(1)).cast("string").alias("bad_lines")) \
        .write.mode("overwrite").text(f"{out}/bad_line_count")
    views = valid_exports(parsed).select("user_id", "chapter_id")
    ranking = eng.course_ranking(views, t.chapters, t.courses)
    report = ranking.select("total_score", "course_id", "title", F.concat(
        F.lit("("), F.col("total_score").cast("string"), F.lit(","), F.col("title"), F.lit(")"))
        .alias("report_line"))
    write_ordered_report(report, f"{out}/report", ["total_score", "course_id", "title"])
    return ranking


def export_reconciliation(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The (user, chapter) pairs that exported files and recorded views count
    differently. Bad lines go to ``output``/quarantine, and the numbers of pairs
    that agree and differ to ``output``/summary."""
    out = output or scratch_path(spark, "export-reconciliation")
    t = Tables(spark, base_dir)
    parsed = parse_export_lines(t.view_exports)
    bad_exports(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    Q.plays_by_source(valid_exports(parsed), t.chapter_views).write.mode("overwrite").parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    agree = F.col("exported_plays") == F.col("recorded_plays")
    pairs.agg(F.count_if(agree).alias("agree"), F.count_if(~agree).alias("differ")) \
        .write.mode("overwrite").parquet(f"{out}/summary")
    return pairs.where(~agree)
