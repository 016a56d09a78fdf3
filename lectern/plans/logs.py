"""Serving-log jobs: per-level counts and reports, parsed lines, tokens,
weekday and event-time extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import log_templates as templates
from lectern.operators import logs as L
from lectern.session import scratch_path
from lectern.sources.sinks import write_lines
from lectern.sources.tables import Tables


def _logs(spark, base_dir):
    return Tables(spark, base_dir).app_logs


def log_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per verbatim level (text before the first colon)."""
    return L.level_counts(_logs(spark, base_dir))


def log_level_report(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """"LEVEL has N instances" lines, written to a text folder (``output`` or
    a new folder under the checkpoint root) and returned."""
    lines = L.level_report_lines(L.level_counts(_logs(spark, base_dir)))
    write_lines(lines, output or scratch_path(spark, "log-level-report"))
    return lines


def parsed_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row split into level and message."""
    return L.parse_lines(_logs(spark, base_dir))


def normalized_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per level, case and surrounding spaces ignored."""
    return L.normalized_level_counts(_logs(spark, base_dir))


def host_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per host and verbatim level."""
    return L.level_counts(_logs(spark, base_dir), ["host"]).select("host", "level", "line_count")


def daily_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERROR and FATAL rows per host, arrival day and level."""
    return L.daily_error_counts(_logs(spark, base_dir))


def host_error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, ERROR/FATAL lines and their share per host and arrival day."""
    return L.host_error_rates(_logs(spark, base_dir))


def log_weekday_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per weekday word (second space-separated piece)."""
    return L.weekday_counts(_logs(spark, base_dir))


def filtered_log_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of every line longer than one character, case and punctuation kept."""
    return L.filtered_tokens(_logs(spark, base_dir))


def log_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every piece longer than one character."""
    return L.token_counts(_logs(spark, base_dir))


def log_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time written in each well-formed line."""
    return L.event_times(_logs(spark, base_dir))


def log_message_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines that differ only in times and numbers, with their hosts and first
    and last arrival."""
    return L.message_patterns(Tables(spark, base_dir).app_logs)


def log_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines grouped into templates whose variable parts are words as well as
    numbers, with their hosts and first and last arrival."""
    return templates.log_templates(_logs(spark, base_dir))
