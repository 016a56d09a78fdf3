"""Subtitle cues: a time line ``HH:MM:SS,mmm --> HH:MM:SS,mmm`` with the text
lines after it up to the next empty line, and the speaking rate per course.

Lines are attached to their cue by a running maximum along a global sort of
(file, line_no) (see ``lectern.operators.sequences``), so even a very long
file is split over many tasks; each cue's few text lines are then gathered
with a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.keyed import global_position
from lectern.operators.sequences import running_max_in_order

TIME_LINE_PATTERN = r"^(\d{2}):(\d{2}):(\d{2}),(\d{3}) --> (\d{2}):(\d{2}):(\d{2}),(\d{3})\z"


def _ms(line, first_group: int):
    g = [F.regexp_extract(line, TIME_LINE_PATTERN, first_group + k).cast("bigint") for k in range(4)]
    return ((g[0] * 3600 + g[1] * 60 + g[2]) * 1000 + g[3])


def duration_ms(line: str) -> Column:
    """End minus start of a time line, in milliseconds."""
    return _ms(line, 5) - _ms(line, 1)


def cues(subtitles: DataFrame) -> DataFrame:
    """One row per time line: file, line_no, course_id, cue_no (the line
    before it when all digits), start_ms, end_ms and text (its text lines
    joined by line feeds, verbatim)."""
    lines = subtitles.select("course_id", "file", "line_no", "line")
    is_time = F.col("line").rlike(TIME_LINE_PATTERN)
    marked = lines.withColumn(
        "_anchor", F.when(is_time, F.col("line_no") * 2 + 1).when(F.col("line") == "", F.col("line_no") * 2))
    # The anchor of a line is the last time line or empty line at or before
    # it in its file, coded as 2 * line_no plus 1 for a time line: the
    # running maximum of (file, anchor) along the global (file, line_no)
    # order finds the latest anchor of the line's own file, and its parity
    # says which kind it is. The order is a range-partitioned sort, so a
    # file of any length is spread over many tasks.
    numbered = global_position(marked, ["file", "line_no"], "_seq")
    owned = running_max_in_order(numbered, "_seq", F.struct("file", "_anchor"), "_latest")
    owned = owned.withColumn("_last", F.when(F.col("_latest.file") == F.col("file"),
                                             F.col("_latest._anchor")))
    text = (owned.where(F.col("_anchor").isNull() & (F.pmod(F.col("_last"), F.lit(2)) == 1))
            .groupBy("file", F.floor(F.col("_last") / 2).cast("bigint").alias("line_no"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                          lambda s: s.getField("line")), "\n").alias("text")))
    times = lines.where(is_time).select(
        "file", "line_no", "course_id", _ms(F.col("line"), 1).alias("start_ms"),
        _ms(F.col("line"), 5).alias("end_ms"))
    numbers = lines.select(
        "file", (F.col("line_no") + 1).alias("line_no"),
        F.when(F.col("line").rlike(r"^[0-9]+\z"), F.expr("try_cast(line AS BIGINT)")).alias("cue_no"))
    return (times.join(numbers, ["file", "line_no"], "left")
            .join(text, ["file", "line_no"], "left")
            .select("file", "line_no", "course_id", "cue_no", "start_ms", "end_ms",
                    F.coalesce("text", F.lit("")).alias("text")))


def speaking_rate(cue_rows: DataFrame) -> DataFrame:
    """Per course: cues, words (non-empty pieces of cue text lines split at
    single spaces), subtitled seconds and words per minute (null at 0 s)."""
    pieces = F.filter(F.split(F.regexp_replace("text", "\n", " "), " "), lambda w: w != "")
    per_cue = cue_rows.select("course_id", F.size(pieces).alias("_words"),
                              ((F.col("end_ms") - F.col("start_ms")) / 1000.0).alias("_seconds"))
    agg = per_cue.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("cues"), F.sum("_words").cast("bigint").alias("words"),
        F.sum("_seconds").alias("seconds"))
    return agg.withColumn("words_per_minute",
                          F.when(F.col("seconds") != 0, F.col("words") / F.col("seconds") * 60))
