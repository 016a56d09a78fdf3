"""Jobs over plain files, the form the view exports, catalog and subtitle
text arrive in before they are loaded as tables.

* views: ``userId,chapterId[,more fields]`` lines in any number of files;
* chapters: ``chapterId,courseId`` lines;
* titles: ``courseId,title`` lines (the title is everything up to the next
  comma, spaces kept);
* subtitle text and a stop-word list: one line per row.

All are bare comma-separated text without header or quoting, read with
explicit schemas; a line whose required field is missing or unreadable
fails the job (use the export ingest to quarantine bad lines instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.operators import engagement as eng
from lectern.operators import words as W
from lectern.session import scratch_path
from lectern.sources.text import read_delimited, read_numbered_lines, read_stop_words, read_text_lines

VIEW_FILE_SCHEMA = T.StructType([T.StructField("user_id", T.LongType(), False),
                                 T.StructField("chapter_id", T.LongType(), False)])
CHAPTER_FILE_SCHEMA = T.StructType([T.StructField("chapter_id", T.LongType(), False),
                                    T.StructField("course_id", T.LongType(), False)])
TITLE_FILE_SCHEMA = T.StructType([T.StructField("course_id", T.LongType(), False),
                                  T.StructField("title", T.StringType(), False)])


def course_ranking_from_files(spark: SparkSession, views_path: str, chapters_path: str,
                              titles_path: str) -> DataFrame:
    """The course ranking from view, chapter and title files (``views_path``
    may be a folder or a pattern such as ``.../views-*.csv``)."""
    views = read_delimited(spark, views_path, VIEW_FILE_SCHEMA)
    chapters = read_delimited(spark, chapters_path, CHAPTER_FILE_SCHEMA)
    titles = read_delimited(spark, titles_path, TITLE_FILE_SCHEMA)
    return eng.course_ranking(views, chapters, titles)


def keyword_ranking_from_files(spark: SparkSession, text_path: str, stop_words_path: str,
                               k: int = 10) -> DataFrame:
    """The ten most frequent non-boring words of a text corpus and a
    stop-word file."""
    lines = read_text_lines(spark, text_path)
    return W.top_words(W.word_counts(lines, read_stop_words(spark, stop_words_path)), k)


def course_report_from_files(spark: SparkSession, views_path: str, chapters_path: str,
                             titles_path: str) -> DataFrame:
    """The lines "(score,title)" of the course ranking, in its order."""
    ranking = course_ranking_from_files(spark, views_path, chapters_path, titles_path)
    return ranking.select(F.format_string("(%d,%s)", "total_score", "title").alias("report_line"))


def keyword_report_from_files(spark: SparkSession, text_path: str, stop_words_path: str) -> DataFrame:
    """The lines "(count,word)" of the keyword ranking, in its order."""
    ranking = keyword_ranking_from_files(spark, text_path, stop_words_path)
    return ranking.select(F.format_string("(%d,%s)", "occurrences", "word").alias("report_line"))


def file_tokens(spark: SparkSession, text_path: str) -> DataFrame:
    """Every space-separated token of every line of the text files, empty
    tokens included (Java split semantics)."""
    from lectern.functions.text import split_tokens
    return read_text_lines(spark, text_path).select(F.explode(split_tokens("line")).alias("token"))


def subtitle_folder_import(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Numbered lines of all subtitle files of a folder, written as a table to ``output``.
    The lines of each file lie in a folder ``file=NAME``."""
    out = output or scratch_path(spark, "subtitle-lines")
    read_numbered_lines(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
