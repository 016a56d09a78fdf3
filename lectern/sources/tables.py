"""Typed scans of the course, subtitle, log and number tables.

Every table is read with an explicit schema (no inference), so a job fails
fast on a wrong input and the scan reads only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # catalog: course titles, possibly repeated or padded
    "courses": T.StructType([
        T.StructField("course_id", T.LongType()),
        T.StructField("title", T.StringType()),
    ]),
    # catalog: chapter -> owning course
    "chapters": T.StructType([
        T.StructField("chapter_id", T.LongType()),
        T.StructField("course_id", T.LongType()),
    ]),
    # catalog: stop-word list, one verbatim line per row
    "boring_words": T.StructType([
        T.StructField("word", T.StringType()),
    ]),
    # activity: one row per chapter play
    "chapter_views": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("chapter_id", T.LongType()),
        T.StructField("viewed_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]),
    # raw lines of exported view files
    "view_exports": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    # subtitle file lines
    "subtitles": T.StructType([
        T.StructField("course_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    # subtitle lines of lectures added later
    "later_subtitles": T.StructType([
        T.StructField("course_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    # catalog: the chapter that a subtitle file belongs to
    "lectures": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("chapter_id", T.LongType()),
    ]),
    # catalog: accounts of the staff
    "staff_accounts": T.StructType([
        T.StructField("user_id", T.LongType()),
    ]),
    # serving-host log lines
    "app_logs": T.StructType([
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("host", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    # integers to summarise
    "numbers": T.StructType([
        T.StructField("number", T.IntegerType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files, with the declared
    schema. A folder of files is streamed file by file as files land; a table
    stored as one file is addressed through a one-file pattern (the file
    source watches patterns and folders, not single files)."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
