"""Ingest exported view files as they land in a folder.

A plain file is read whole (the text source's ``wholetext`` mode), so its lines
keep their 1-based numbers. Exports too large for one task land as numbered
lines instead: JSON rows of line_no and line in a folder ``file=NAME``, in any
number of parts. Lines are validated with the same expressions as the batch
ingest. Typed rows and quarantined lines are appended per micro-batch; the file
source's checkpoint records which files were read, so a restart reads only new
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.exports import bad_exports, parse_export_lines, valid_exports
from lectern.streaming.sinks import batch_writer, multi_writer, read_batches, run_until_drained

TYPED_SCHEMA = "file string, line_no bigint, user_id bigint, chapter_id bigint, viewed_at timestamp_ntz"
QUARANTINE_SCHEMA = "file string, line_no bigint, line string"
# Files in a micro-batch. They are spread over its tasks.
FILES_PER_BATCH = 1000


def export_lines(files: DataFrame) -> DataFrame:
    """(file, line_no, line) from whole-file rows (value, with the file path):
    lines split at line feeds; the empty piece after a final line feed is
    not a line."""
    name = F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    body = F.regexp_replace("value", r"\n\z", "")
    return (files.select(name.alias("file"), F.posexplode(F.split(body, "\n", -1)).alias("_i", "line"))
            .select("file", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line"))


def ingest_export_files(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        files_per_batch: int = FILES_PER_BATCH, numbered: bool = False) -> None:
    """Read new files in ``landing`` (``files_per_batch`` per micro-batch),
    append typed rows to ``output``/views and bad lines to
    ``output``/quarantine. ``numbered`` tells that the files hold numbered lines."""
    files = spark.readStream.option("maxFilesPerTrigger", str(files_per_batch))
    if numbered:
        lines = files.schema(QUARANTINE_SCHEMA).json(landing)
    else:
        lines = export_lines(files.schema("value string").text(landing, wholetext=True))
    parsed = parse_export_lines(lines)
    writer = multi_writer([batch_writer(f"{output}/views", valid_exports),
                           batch_writer(f"{output}/quarantine", bad_exports)])
    run_until_drained(parsed, writer, checkpoint, "append")


def ingested_views(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/views", TYPED_SCHEMA).drop("batch")


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/quarantine", QUARANTINE_SCHEMA).drop("batch")
