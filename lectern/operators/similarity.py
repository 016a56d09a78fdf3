"""Course vocabulary vectors: tf-idf distinctive words and cosine similarity.

A course's vector is its per-word occurrence counts. The cosine of two
courses is computed from the sparse vectors: the products of counts are summed
in blocks of courses (a word used by every course is spread over many tasks),
and the norms are joined afterwards; the top five per course are cut per course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.pairs import pair_sums
from lectern.operators.words import top_words_per_group
from lectern.session import stored


def course_word_counts(words_by_course: DataFrame) -> DataFrame:
    """(course_id, word, n) from one row per word occurrence."""
    return words_by_course.groupBy("course_id", "word").agg(F.count(F.lit(1)).alias("n"))


def distinctive_words(counts: DataFrame, n_courses: int, k: int = 10) -> DataFrame:
    """Top ``k`` words per course by tf * ln(N / df) with N = ``n_courses``;
    zero weights dropped."""
    totals = counts.groupBy("course_id").agg(F.sum("n").alias("_total"))
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    scored = (counts.join(totals, "course_id").join(df, "word")
              .select("course_id", "word",
                      ((F.col("n") / F.col("_total")) * F.log(F.lit(float(n_courses)) / F.col("_df")))
                      .alias("weight"))
              .where(F.col("weight") > 0))
    return top_words_per_group(scored, "course_id", k, score="weight")


def cosine_top_k(counts: DataFrame, k: int = 5) -> DataFrame:
    """For each course, the ``k`` other courses with the highest cosine
    similarity of word-count vectors (ties by other id), similarity > 0."""
    counts = stored(counts.select("course_id", "word", "n"), "course-words")
    norms = counts.groupBy("course_id").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("_norm"))
    half = stored(pair_sums(counts, "word", "course_id", "n").withColumnRenamed("total", "_dot"), "course-products")
    dots = (half.select(F.col("course_id_a").alias("course_id"), F.col("course_id_b").alias("other_course_id"), "_dot")
            .unionByName(half.select(F.col("course_id_b").alias("course_id"),
                                     F.col("course_id_a").alias("other_course_id"), "_dot")))
    na = norms.select("course_id", F.col("_norm").alias("_n1"))
    nb = norms.select(F.col("course_id").alias("other_course_id"), F.col("_norm").alias("_n2"))
    sims = (dots.join(na, "course_id").join(nb, "other_course_id")
            .select("course_id", "other_course_id",
                    (F.col("_dot") / (F.col("_n1") * F.col("_n2"))).alias("similarity"))
            .where(F.col("similarity") > 0))
    w = Window.partitionBy("course_id").orderBy(F.desc("similarity"), F.asc("other_course_id"))
    return (sims.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("course_id", F.col("rank").cast("int").alias("rank"), "other_course_id", "similarity"))
