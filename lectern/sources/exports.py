"""Exported view files: bare ``userId,chapterId,yyyy-MM-dd HH:mm:ss`` lines.

A line is valid when, split at commas, its first two fields -- after trimming
spaces -- are base-10 integers (optional leading minus) that fit in 64 bits.
Further fields are ignored; the third is the view time when it reads as
``yyyy-MM-dd HH:mm:ss`` after trimming spaces and a trailing carriage return,
and null otherwise. Every other line (empty, blank, header, quoted, letters,
empty or overflowing fields, other separators) is bad and kept aside with its
file, line number and raw text. Validation is expressions only, so parsing
runs inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _field(line: Column, i: int) -> Column:
    return F.get(F.split(line, ",", -1), i)


def _int_field(line: Column, i: int) -> Column:
    f = F.trim(_field(line, i))
    return F.when(f.rlike(INTEGER_PATTERN), f.try_cast("bigint"))


def _parse_time(f: Column) -> Column:
    def part(start, length):
        return F.substring(f, start, length).try_cast("int")
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                  part(12, 2), part(15, 2), part(18, 2))
    return F.when(f.rlike(TIME_PATTERN), ts)


def parse_export_lines(raw: DataFrame) -> DataFrame:
    """Add user_id, chapter_id, viewed_at and a validity flag ``_valid`` to
    (file, line_no, line) rows. Lines stored twice collapse to one row."""
    line = F.col("line")
    uid = _int_field(line, 0)
    cid = _int_field(line, 1)
    return (raw.select("file", "line_no", "line").dropDuplicates(["file", "line_no"])
            .select("file", "line_no", "line", uid.alias("user_id"), cid.alias("chapter_id"),
                    _parse_time(F.regexp_replace(_field(line, 2), r"^ +|[ \r]+\z", "")).alias("viewed_at"))
            .withColumn("_valid", F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()))


def valid_exports(parsed: DataFrame) -> DataFrame:
    """Typed rows of valid lines: file, line_no, user_id, chapter_id, viewed_at."""
    return parsed.where("_valid").select("file", "line_no", "user_id", "chapter_id", "viewed_at")


def bad_exports(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: file, line_no and the raw line."""
    return parsed.where(~F.col("_valid")).select("file", "line_no", "line")
