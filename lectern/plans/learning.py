"""Learned jobs: course topics, viewer segments, completion prediction and
course recommendations. Their output is a model's, so they are checked by
held-out accuracy and by separations built into test data rather than by
fixed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import engagement as eng
from lectern.operators import learning as ML
from lectern.operators.sequences import sessions
from lectern.operators.similarity import course_word_counts
from lectern.operators.words import content_words
from lectern.sources.tables import Tables


def course_topic_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Courses clustered into k topics by subtitle vocabulary, with each
    topic's size and leading words."""
    t = Tables(spark, base_dir)
    counts = course_word_counts(content_words(t.subtitles, t.boring_words, ["course_id"]))
    return ML.topic_clusters(counts, k)


def viewer_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Viewers segmented by plays, courses, completion and session habits."""
    t = Tables(spark, base_dir)
    plays = t.chapter_views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
    progress = eng.course_progress(t.chapter_views, t.chapters)
    timed = (plays.where(F.col("viewed_at").isNotNull()).distinct()
             .select("user_id", "chapter_id", "viewed_at"))
    return ML.segments(ML.viewer_features(plays, progress, sessions(timed)), k)


def completion_predictor(spark: SparkSession, base_dir: str, first_plays: int = 3) -> DataFrame:
    """Whether each user passes 90 percent of each course they started, predicted
    from their first plays of it by a model fitted on other users. Plays without a
    time have no place among the first ones and are left out."""
    t = Tables(spark, base_dir)
    return ML.completion_model(ML.early_play_features(t.chapter_views, t.chapters, first_plays))


def course_recommendations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top k courses per viewer among those not started, scored by how many
    viewers they share with the courses the viewer started."""
    t = Tables(spark, base_dir)
    return ML.recommend_courses(eng.course_progress(t.chapter_views, t.chapters), k)
