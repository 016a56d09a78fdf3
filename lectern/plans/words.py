"""Subtitle-text jobs: keyword rankings, word counts, stop words, tokens,
per-course vocabularies and cues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import normalize
from lectern.operators import words as W
from lectern.operators.cues import cues, speaking_rate
from lectern.operators.keyed import global_position
from lectern.operators.similarity import cosine_top_k, course_word_counts, distinctive_words
from lectern.operators.sketches import heavy_hitters
from lectern.operators.spelling import misspelt
from lectern.session import stored
from lectern.sources.tables import Tables


def _content(t: Tables, keep=None) -> DataFrame:
    return W.content_words(t.subtitles, t.boring_words, keep)


def keyword_ranking(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent non-boring words of all subtitle lines."""
    return W.top_words(W.count_words(_content(Tables(spark, base_dir))), k)


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every non-boring subtitle word."""
    return W.count_words(_content(Tables(spark, base_dir)))


def word_frequency_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-boring word with its unique 1-based place by descending
    occurrences, then word."""
    counts = W.count_words(_content(Tables(spark, base_dir)))
    return global_position(counts, [F.desc("occurrences"), F.asc("word")], "position") \
        .select("position", "word", "occurrences")


def rarest_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k least frequent non-boring words, ties by word."""
    return W.rarest_words(W.count_words(_content(Tables(spark, base_dir))), k)


def top_words_including_boring(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent words with no stop-word list applied."""
    return W.top_words(W.count_words(W.line_words(Tables(spark, base_dir).subtitles)), k)


def boring_word_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each stop word found in the subtitles."""
    t = Tables(spark, base_dir)
    return W.count_words(W.keep_stop_words(W.line_words(t.subtitles), t.boring_words))


def boring_word_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stop-word list as a set of exact strings."""
    return W.stop_word_set(Tables(spark, base_dir).boring_words)


def derive_boring_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words found in the subtitles of every course (a derived stop-word list)."""
    return W.derive_stop_words(Tables(spark, base_dir).subtitles, "course_id")


def course_top_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per course, the ten most frequent non-boring words."""
    counts = W.count_words(_content(Tables(spark, base_dir), ["course_id"]), ["course_id"])
    return W.top_words_per_group(counts, "course_id", k)


def course_distinctive_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per course, the ten words with the highest tf-idf weight."""
    t = Tables(spark, base_dir)
    counts = course_word_counts(_content(t, ["course_id"]))
    n_courses = t.subtitles.select("course_id").distinct().count()
    return distinctive_words(counts, n_courses, k)


def course_similarity(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per course, the five most similar courses by cosine of word counts."""
    counts = course_word_counts(_content(Tables(spark, base_dir), ["course_id"]))
    return cosine_top_k(counts, k)


def approx_top_keywords(spark: SparkSession, base_dir: str, support: float = 0.01,
                        tracked: int = 10_000) -> DataFrame:
    """Heavy-hitter words (at least 1% of all non-boring words) with
    estimated counts, from one pass with bounded memory per task."""
    return heavy_hitters(_content(Tables(spark, base_dir)), support, tracked)


def normalized_subtitle_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every subtitle line reduced to ASCII letters and whitespace, lower-cased."""
    s = Tables(spark, base_dir).subtitles
    return s.select("file", "line_no", normalize("line").alias("normalized"))


def subtitle_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every space-separated token of every line (Java split semantics)."""
    return W.tokens_with_index(Tables(spark, base_dir).subtitles, ["file", "line_no"])


def token_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per length in code points."""
    return W.token_length_histogram(Tables(spark, base_dir).subtitles)


def line_field_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space-separated field count of every raw line, empty fields included."""
    return W.line_field_counts(Tables(spark, base_dir).subtitles, ["file", "line_no"])


def subtitle_cues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed cues of the subtitle files with their text."""
    return cues(Tables(spark, base_dir).subtitles)


def course_speaking_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per minute of subtitled time, per course."""
    return speaking_rate(cues(Tables(spark, base_dir).subtitles))


def misspelt_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of subtitles and course titles that are probably misspelt, with the
    word that was meant."""
    t = Tables(spark, base_dir)
    titles = t.courses.distinct().select(F.col("title").alias("line"), F.lit(True).alias("in_title"))
    lines = t.subtitles.select("line").unionAll(t.later_subtitles.select("line")).withColumn("in_title", F.lit(False))
    counts = stored(W.line_words(lines.unionAll(titles), ["in_title"]).groupBy("word").agg(
        F.count("*").alias("occurrences"), F.max("in_title").alias("in_title")), "word-counts")
    return misspelt(counts).select("word", "occurrences", "suggestion", "suggestion_occurrences", "distance", "in_title")
