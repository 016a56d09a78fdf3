"""What lectures teach and how viewers take it: a word index of the subtitles,
the words an audience heard, new words per lecture, and pace against the share
of viewers that go on.

Word occurrences are counted per lecture file before any join, so that the
later steps move one row per word and file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.cues import TIME_LINE_PATTERN, duration_ms
from lectern.operators.keyed import global_position
from lectern.operators.words import line_words, remove_stop_words


def word_index(lines: DataFrame, boring_words: DataFrame) -> DataFrame:
    """(word, file, occurrences, line_nos): where each word that is no stop word
    is spoken. The numbers of its lines are ascending, each once."""
    found = line_words(lines, ["file", "line_no"]).groupBy("word", "file").agg(
        F.count("*").alias("occurrences"), F.array_sort(F.collect_set("line_no")).alias("line_nos"))
    return remove_stop_words(found, boring_words).select("word", "file", "occurrences", "line_nos")


def chapter_viewers(views: DataFrame) -> DataFrame:
    """The distinct (user_id, chapter_id) pairs with both ids."""
    return views.select("user_id", "chapter_id").dropna().distinct()


def heard_words(lines: DataFrame, lectures: DataFrame, views: DataFrame,
                boring_words: DataFrame) -> DataFrame:
    """Words by how many viewers heard them: each occurrence counts once for
    every viewer of its lecture's chapter. Files without a chapter don't count."""
    audience = chapter_viewers(views).groupBy("chapter_id").agg(F.count("*").alias("viewers"))
    files = lectures.dropna().join(audience, "chapter_id", "left").select("file", "viewers")
    counts = line_words(lines, ["file"]).groupBy("word", "file").agg(F.count("*").alias("n"))
    heard = counts.join(files, "file").groupBy("word").agg(
        F.sum("n").alias("occurrences"), F.sum(F.col("n") * F.col("viewers")).alias("heard"))
    ranked = global_position(remove_stop_words(heard.where("heard > 0"), boring_words),
                             [F.desc("heard"), "word"])
    return ranked.select("position", "word", "occurrences", "heard")


def vocabulary_growth(lines: DataFrame, boring_words: DataFrame) -> DataFrame:
    """Per course and file, in the order of file names: words that no earlier
    file of the course has, and their running total. A file without words has 0."""
    first = (line_words(lines, ["course_id", "file"]).groupBy("course_id", "word")
             .agg(F.min("file").alias("file")))
    new = remove_stop_words(first, boring_words).select("course_id", "file", F.lit(1).alias("new"))
    files = lines.select("course_id", "file").distinct().withColumn("new", F.lit(0))
    in_order = Window.partitionBy("course_id").orderBy("file")
    return new.union(files).groupBy("course_id", "file").agg(F.sum("new").alias("new_words")).select(
        "course_id", "file", F.row_number().over(in_order).alias("position"), "new_words",
        F.sum("new_words").over(in_order).alias("total_words"))


def pace_and_retention(chapters: DataFrame, views: DataFrame, lectures: DataFrame,
                       lines: DataFrame) -> DataFrame:
    """Per chapter with viewers and subtitles: how many viewers also played the
    course's next chapter (null for its last), and the words spoken a minute."""
    following = F.lead("chapter_id").over(Window.partitionBy("course_id").orderBy("chapter_id"))
    order = chapters.distinct().withColumn("next_id", following)
    seen = chapter_viewers(views)
    went_on = seen.select("user_id", F.col("chapter_id").alias("next_id"), F.lit(1).alias("went_on"))
    audience = (seen.join(order, "chapter_id").join(went_on, ["user_id", "next_id"], "left")
                .groupBy("chapter_id", "course_id", "next_id")
                .agg(F.count("*").alias("viewers"), F.count("went_on").alias("went_on")))

    is_time = F.col("line").rlike(TIME_LINE_PATTERN)
    pieces = F.size(F.filter(F.split("line", " "), lambda w: w != ""))
    speech = lines.groupBy("file").agg(
        F.sum(F.when(is_time | F.col("line").rlike(r"^[0-9]+\z"), 0).otherwise(pieces)).alias("words"),
        F.sum(F.when(is_time, duration_ms("line")).otherwise(0)).alias("ms"))
    pace = (speech.join(lectures.dropna(), "file").groupBy("chapter_id")
            .agg(F.sum("words").alias("words"), (F.sum("ms") / 1000).alias("seconds")))
    continued = F.when(F.col("next_id").isNotNull(), F.col("went_on"))
    return audience.join(pace, "chapter_id").select(
        "chapter_id", "course_id", "viewers", continued.alias("continued"),
        (continued / F.col("viewers")).alias("continued_share"), "words", "seconds",
        F.when(F.col("seconds") != 0, F.col("words") / F.nullif("seconds", F.lit(0.0)) * 60)
        .alias("words_per_minute"))
