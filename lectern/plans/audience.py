"""Jobs on when and how long viewers watch, and which ways they take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import words
from lectern.operators import audience as A
from lectern.operators.completion import next_courses, score_history
from lectern.operators.lectures import word_index
from lectern.operators.phrases import key_phrases, ranked_files
from lectern.operators.sequences import sessions
from lectern.operators.sketches import daily_viewer_sketches, rolling_viewers
from lectern.operators.words import remove_stop_words
from lectern.session import scratch_path
from lectern.sources.erasable import ErasableTable
from lectern.sources.tables import Tables


def peak_concurrent_viewers(spark: SparkSession, base_dir: str, minutes: int = 30) -> DataFrame:
    """The most viewers each course has at one moment, and when that was first."""
    t = Tables(spark, base_dir)
    return A.peak_concurrency(t.chapter_views, t.chapters, minutes)


def outage_viewer_impact(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Viewers who were watching during each outage of a host, and who stopped. Every
    pair of an outage and a session that it hit is written to ``output``."""
    t = Tables(spark, base_dir)
    out = output or scratch_path(spark, "outage-hits")
    outages = A.host_outages(t.app_logs)
    watched = sessions(t.chapter_views.select(*A.PLAY).dropna(), distinct_on=A.PLAY)
    (A.overlapping(outages, watched, ("outage_start", "outage_end"), ("session_start", "session_end"))
     .select("host", "outage_start", "outage_end", "user_id", "session_start", "session_end")
     .write.mode("overwrite").parquet(out))
    return A.outage_impact(outages, spark.read.parquet(out))


def course_survival_curve(spark: SparkSession, base_dir: str, idle_days: int = 14) -> DataFrame:
    """The share of viewers who stay with a course, by days since their first play."""
    t = Tables(spark, base_dir)
    return A.survival_curve(t.chapter_views, t.chapters, idle_days)


def common_chapter_paths(spark: SparkSession, base_dir: str, min_viewers: int = 10,
                         min_share: float = 0.05) -> DataFrame:
    """Sequences of chapters that many viewers of a course follow."""
    t = Tables(spark, base_dir)
    return A.common_paths(t.chapter_views, t.chapters, min_viewers, min_share)


def rolling_active_viewers(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Estimated viewers of the last 7 and 28 days, for every day with a play. The
    days' sketches are written to ``output``; any span is answered from them."""
    out = output or scratch_path(spark, "daily-viewers")
    daily_viewer_sketches(Tables(spark, base_dir).chapter_views).write.mode("overwrite").parquet(out)
    return rolling_viewers(spark.read.parquet(out))


def course_key_phrases(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The two-word phrases that are typical of each course's lectures."""
    t = Tables(spark, base_dir)
    return key_phrases(t.subtitles.unionByName(t.later_subtitles), t.boring_words, k)


def build_search(spark: SparkSession, base_dir: str, output: str) -> None:
    """Store what searches read: the word index in the order of words, and the files' lengths."""
    t = Tables(spark, base_dir)
    lines = t.subtitles.unionByName(t.later_subtitles)
    (word_index(lines, t.boring_words).repartitionByRange("word", "file").sortWithinPartitions("word", "file")
     .write.mode("overwrite").parquet(f"{output}/words"))
    (spark.read.parquet(f"{output}/words").groupBy("file").agg(F.sum("occurrences").alias("length"))
     .write.mode("overwrite").parquet(f"{output}/lengths"))


def search(spark: SparkSession, base_dir: str, index: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` lectures that fit a query best, from a stored index."""
    t = Tables(spark, base_dir)
    asked = spark.range(1).select(F.explode(words(F.lit(query))).alias("word")).distinct()
    asked = [r.word for r in remove_stop_words(asked, t.boring_words).collect()]
    best = ranked_files(spark.read.parquet(f"{index}/words"), spark.read.parquet(f"{index}/lengths"), asked, k)
    chapter = t.lectures.groupBy("file").agg(F.min("chapter_id").alias("chapter_id"))
    return best.join(chapter, "file", "left").select("position", "file", "chapter_id", "score", "matched_words")


def ranked_lecture_search(spark: SparkSession, base_dir: str, query: str = "E-mail notes for the co-op",
                          output: str | None = None) -> DataFrame:
    """The ten lectures that fit a query best. The index is stored in ``output`` first."""
    out = output or scratch_path(spark, "lecture-search")
    build_search(spark, base_dir, out)
    return search(spark, base_dir, out, query)


def next_course_after_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which course viewers start next once they have completed one."""
    t = Tables(spark, base_dir)
    return next_courses(t.chapter_views, t.chapters)


def course_score_history(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Every course's total score over time, written to ``output``. The ranking of
    any past day follows from that table with ``ranking_on``."""
    t = Tables(spark, base_dir)
    out = output or scratch_path(spark, "score-history")
    score_history(t.chapter_views, t.chapters).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def viewer_data_erasure(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Plays stored as a table under ``output``, without those of the listed accounts."""
    t = Tables(spark, base_dir)
    plays = ErasableTable(spark, output or scratch_path(spark, "erasable-plays"),
                          "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz, ingested_at timestamp_ntz",
                          "user_id")
    plays.replace(t.chapter_views)
    plays.erase(t.staff_accounts)
    return plays.rows()
