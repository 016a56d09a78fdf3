"""Serving-log lines: level and message fields, counts by level, host, day,
weekday, and the event time written inside each line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import log_level, log_message, split_all

# Levels a well-formed line may start with.
LEVELS = ["INFO", "WARN", "ERROR", "DEBUG", "FATAL"]
# English weekday and month names as written in the event text.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]
# LEVEL: Weekday D Month HHMM, optionally followed by a space and more text.
WELL_FORMED_PATTERN = (r"^(" + "|".join(LEVELS) + r"): (" + "|".join(WEEKDAYS) + r") "
                       r"([1-9]|[12][0-9]|3[01]) (" + "|".join(MONTHS) + r") "
                       r"([0-9]{4})( (?s:.*))?\z")


def parse_lines(logs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """level (text before the first colon, or the whole line) and message
    (text between the first and second colon; null without a colon)."""
    keep = keep if keep is not None else ["received_at", "host"]
    return logs.select(*keep, log_level("line").alias("level"), log_message("line").alias("message"))


def level_counts(logs: DataFrame, extra_keys: list | None = None) -> DataFrame:
    """Rows per verbatim level (case-sensitive, untrimmed), every row counting."""
    keys = list(extra_keys or [])
    return logs.groupBy(*keys, log_level("line").alias("level")).agg(
        F.count(F.lit(1)).alias("line_count"))


def normalized_level_counts(logs: DataFrame) -> DataFrame:
    """Rows per level trimmed of spaces and upper-cased."""
    norm = F.upper(F.trim(log_level("line")))
    return logs.groupBy(norm.alias("normalized_level")).agg(F.count(F.lit(1)).alias("line_count"))


def level_report_lines(counts: DataFrame) -> DataFrame:
    """"LEVEL has N instances" per level."""
    return counts.select(F.format_string("%s has %d instances", "level", "line_count")
                         .alias("report_line"))


def error_lines(logs: DataFrame, levels: tuple = ("ERROR", "FATAL")) -> DataFrame:
    return logs.withColumn("level", log_level("line")).where(F.col("level").isin(*levels))


def daily_error_counts(logs: DataFrame) -> DataFrame:
    """ERROR and FATAL rows per host, arrival day and level."""
    return (error_lines(logs)
            .groupBy("host", F.to_date("received_at").alias("day"), "level")
            .agg(F.count(F.lit(1)).alias("line_count")))


def host_error_rates(logs: DataFrame, levels: tuple = ("ERROR", "FATAL")) -> DataFrame:
    """Per host and arrival day: all lines, ERROR or FATAL lines (verbatim
    level) and their share, so a host that starts failing stands out even
    when its volume changes. One pass with a partial aggregate per
    (host, day)."""
    is_error = log_level("line").isin(*levels)
    return (logs.groupBy("host", F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(is_error, 1)).alias("error_lines"))
            .withColumn("error_share", F.col("error_lines") / F.col("lines")))


def weekday_counts(logs: DataFrame) -> DataFrame:
    """Rows per second space-separated piece of the line (null when absent)."""
    return (logs.groupBy(F.get(split_all("line"), 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def filtered_tokens(logs: DataFrame, keep: list[str] | None = None, min_length: int = 2) -> DataFrame:
    """Pieces of each line split at single spaces, keeping those with at
    least ``min_length`` code points, with their 0-based index in the split."""
    keep = keep if keep is not None else ["received_at", "host"]
    exploded = logs.select(*keep, F.posexplode(split_all("line")).alias("token_index", "token"))
    return (exploded.where(F.char_length("token") >= min_length)
            .select(*keep, F.col("token_index").cast("int"), "token"))


def token_counts(logs: DataFrame, min_length: int = 2) -> DataFrame:
    """Occurrences of every kept piece over all rows."""
    return (filtered_tokens(logs, [], min_length).groupBy("token")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def event_times(logs: DataFrame) -> DataFrame:
    """For each well-formed line: level, day of month and the event time.
    The year is that of received_at, or the previous one when the event time
    would otherwise fall more than one day after received_at (lines written
    just before a new year). A day that the year does not have gives null."""
    m = logs.where(F.col("line").rlike(WELL_FORMED_PATTERN))
    level = F.regexp_extract("line", WELL_FORMED_PATTERN, 1)
    day = F.regexp_extract("line", WELL_FORMED_PATTERN, 3).cast("int")
    month_name = F.regexp_extract("line", WELL_FORMED_PATTERN, 4)
    hhmm = F.regexp_extract("line", WELL_FORMED_PATTERN, 5)
    month = F.array_position(F.array(*[F.lit(mn) for mn in MONTHS]), month_name).cast("int")
    hour = F.substring(hhmm, 1, 2).cast("int")
    minute = F.substring(hhmm, 3, 2).cast("int")
    year = F.year("received_at")
    base = m.select("received_at", "host", level.alias("level"), day.alias("day_of_month"),
                    month.alias("_m"), hour.alias("_h"), minute.alias("_mi"), year.alias("_y"))
    this_year = F.expr("try_make_timestamp_ntz(_y, _m, day_of_month, _h, _mi, 0)")
    prev_year = F.expr("try_make_timestamp_ntz(_y - 1, _m, day_of_month, _h, _mi, 0)")
    too_late = this_year > F.col("received_at") + F.expr("INTERVAL 1 DAY")
    return base.select("received_at", "host", "level", "day_of_month",
                       F.when(too_late, prev_year)
                       .otherwise(this_year).alias("event_time"))


def untimed(line: str) -> Column:
    """The line without its first event time."""
    event_time = "(?:" + "|".join(WEEKDAYS) + ") [0-9]{1,2} (?:" + "|".join(MONTHS) + ") [0-9]{4}"
    return F.regexp_replace(line, f"^((?s:.*?)) ?{event_time}", "$1")


def message_patterns(logs: DataFrame) -> DataFrame:
    """Lines grouped by what is left without their first event time and with a #
    for every number: rows, distinct hosts, first and last arrival."""
    return logs.groupBy(F.regexp_replace(untimed("line"), "[0-9]+", "#").alias("pattern")).agg(
        F.count("*").alias("line_count"), F.count_distinct("host").alias("hosts"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
