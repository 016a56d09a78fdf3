"""Readers for plain text inputs: line files, stop-word lists and bare
comma-separated files (no header, no quoting, no trimming)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"^-?[0-9]+\z"


def read_text_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per line of the text files under ``path`` (a file, folder or
    pattern), blank lines included. Lines end with a line feed, a carriage
    return or both, so files from any system read alike."""
    return (spark.read.schema(T.StructType([T.StructField("value", T.StringType())]))
            .text(path).withColumnRenamed("value", column))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file, line_no, line) of text files in folders ``file=NAME``, numbered from 1.

    A file may be read in several pieces, in any order: its lines are numbered by
    the place of their piece and their order in it."""
    lines = spark.read.schema("value string, file string").text(folder).select(
        "file", "value", F.struct("_metadata.file_path", "_metadata.file_block_start",
                                  F.monotonically_increasing_id()).alias("place"))
    number = F.row_number().over(Window.partitionBy("file").orderBy("place")).cast("bigint")
    return lines.select("file", number.alias("line_no"), F.col("value").alias("line"))


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word file: one verbatim word per line (not trimmed, not
    case-folded), repeats collapsed."""
    return read_text_lines(spark, path, "word").distinct()


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   strict: bool = True) -> DataFrame:
    """Bare delimited text with an explicit schema: each line is split at
    every ``sep``; quotes are ordinary characters, fields are not trimmed and
    fields past the schema are ignored. Integer fields must be plain base-10
    digits with an optional minus. With ``strict``, a line whose
    non-nullable field is missing or unreadable fails the job with the line
    in the message; otherwise such a field reads as null."""
    raw = read_text_lines(spark, path, "_line")
    parts = F.split(F.col("_line"), _quote(sep), -1)
    cols = []
    for i, field in enumerate(schema.fields):
        piece = F.get(parts, i)
        if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            value = F.when(piece.rlike(INTEGER_PATTERN), piece.try_cast(field.dataType))
        else:
            value = piece.cast(field.dataType)
        if strict and not field.nullable:
            message = F.concat(F.lit(f"unreadable {field.name} in line: "), F.col("_line"))
            value = F.when(value.isNull(), F.raise_error(message)).otherwise(value)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def _quote(sep: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
