"""Streaming jobs over arriving log lines, windowed on arrival time.

Every micro-batch appends its counts per window, and readers add them up. The
sums do not depend on the order in which files land, and a restart neither
loses nor repeats a line. Windows are cut on the arrival time as written,
without a time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import log_level
from lectern.session import scratch_path
from lectern.sources.tables import stream_table
from lectern.streaming.sinks import batch_writer, read_batches, run_until_drained

ERROR_LEVELS = ("ERROR", "FATAL")


def _window_start(minutes: int):
    return F.window("received_at", f"{minutes} minutes").start.alias("window_start")


def level_minutes(logs: DataFrame, output: str, checkpoint: str) -> None:
    """Append each micro-batch's lines per (arrival minute, level) to ``output``."""
    def count(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(_window_start(1), log_level("line").alias("level"))
                .agg(F.count(F.lit(1)).alias("line_count")))
    run_until_drained(logs, batch_writer(output, count), checkpoint, "append")


def level_minute_table(spark: SparkSession, output: str) -> DataFrame:
    """Lines per (arrival minute, level) over all batches so far."""
    rows = read_batches(spark, output, "window_start timestamp_ntz, level string, line_count bigint")
    return rows.groupBy("window_start", "level").agg(F.sum("line_count").alias("line_count"))


def log_levels_per_minute_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Log lines per level per arrival minute from the log stream."""
    work = work or scratch_path(spark, "levels-per-minute")
    level_minutes(stream_table(spark, base_dir, "app_logs"), f"{work}/out", f"{work}/checkpoint")
    return level_minute_table(spark, f"{work}/out")


def error_windows(logs: DataFrame, output: str, checkpoint: str) -> None:
    """Append each micro-batch's ERROR and FATAL lines per host and five minutes to ``output``."""
    def count(batch: DataFrame) -> DataFrame:
        return (batch.where(log_level("line").isin(*ERROR_LEVELS)).groupBy("host", _window_start(5))
                .agg(F.count(F.lit(1)).alias("error_lines")))
    run_until_drained(logs, batch_writer(output, count), checkpoint, "append")


def error_alerts(spark: SparkSession, output: str, threshold: int) -> DataFrame:
    """Hosts and windows with at least ``threshold`` error lines over all batches so far."""
    rows = read_batches(spark, output, "host string, window_start timestamp_ntz, error_lines bigint")
    return (rows.groupBy("host", "window_start").agg(F.sum("error_lines").alias("error_lines"))
            .where(F.col("error_lines") >= threshold))


def error_burst_alerts(spark: SparkSession, base_dir: str, threshold: int = 5,
                       work: str | None = None) -> DataFrame:
    """Hosts with at least ``threshold`` ERROR/FATAL lines in a five-minute window."""
    work = work or scratch_path(spark, "error-bursts")
    error_windows(stream_table(spark, base_dir, "app_logs"), f"{work}/out", f"{work}/checkpoint")
    return error_alerts(spark, f"{work}/out", threshold)
