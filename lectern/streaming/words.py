"""Live subtitle word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.words import word_counts
from lectern.session import scratch_path
from lectern.sources.tables import Tables, stream_table
from lectern.streaming.keyed_table import KeyedTable, summed
from lectern.streaming.sinks import run_until_drained


def live_counts(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed table of word counts under ``path``."""
    return KeyedTable(spark, path, "word string, occurrences bigint", "word")


def word_count_updates(lines: DataFrame, boring_words: DataFrame, output: str, checkpoint: str) -> None:
    """Keep the occurrences of every non-boring word as lines arrive."""
    table = live_counts(lines.sparkSession, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.update(word_counts(batch, boring_words), batch_id, summed(["word"], occurrences=F.sum))
    run_until_drained(lines, write, checkpoint, "append")


def live_word_counts_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Subtitle word counts maintained as lines arrive."""
    work = work or scratch_path(spark, "live-word-counts")
    t = Tables(spark, base_dir)
    word_count_updates(stream_table(spark, base_dir, "subtitles"), t.boring_words,
                       f"{work}/out", f"{work}/checkpoint")
    return live_counts(spark, f"{work}/out").rows()
