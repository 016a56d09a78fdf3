"""Jobs on what lectures teach and which viewers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import lectures as L
from lectern.operators import retention as R
from lectern.session import scratch_path
from lectern.sources.tables import Tables


def _all_lines(t: Tables) -> DataFrame:
    return t.subtitles.unionByName(t.later_subtitles)


def lecture_search_index(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """For every word, the lectures and lines where it is spoken. The index is
    written to ``output`` in the order of its words, so that a search for one
    word reads only the row groups whose range holds it."""
    t = Tables(spark, base_dir)
    out = output or scratch_path(spark, "lecture-index")
    (L.word_index(_all_lines(t), t.boring_words).repartitionByRange("word", "file")
     .sortWithinPartitions("word", "file").write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def heard_keyword_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subtitle words ranked by how many viewers heard them."""
    t = Tables(spark, base_dir)
    return L.heard_words(_all_lines(t), t.lectures, t.chapter_views, t.boring_words)


def subtitle_vocabulary_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """New words that each further lecture brings to its course."""
    t = Tables(spark, base_dir)
    return L.vocabulary_growth(_all_lines(t), t.boring_words)


def chapter_pace_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chapter, words a minute and the share of viewers who go on to the next."""
    t = Tables(spark, base_dir)
    return L.pace_and_retention(t.chapters, t.chapter_views, t.lectures, _all_lines(t))


def course_completion_funnel_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers who start a course or pass 25, 50 or 90 percent of it, by week."""
    t = Tables(spark, base_dir)
    return R.weekly_funnel(t.chapter_views, t.chapters)


def viewer_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the viewers who started in a week, the share still watching in later weeks."""
    return R.weekly_cohorts(Tables(spark, base_dir).chapter_views)


def staff_view_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of each course's plays and played chapters that comes from staff."""
    t = Tables(spark, base_dir)
    return R.staff_share(t.chapter_views, t.chapters, t.staff_accounts)
