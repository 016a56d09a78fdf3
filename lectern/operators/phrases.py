"""Two-word phrases that are typical of a course, and ranked search over a word index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import words
from lectern.operators.joins import bounded_broadcast
from lectern.operators.words import stop_word_set, top_words_per_group


def _part(observed: Column, expected: Column) -> Column:
    """One cell's part of the likelihood ratio; an empty cell adds nothing."""
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def key_phrases(lines: DataFrame, boring_words: DataFrame, k: int = 10) -> DataFrame:
    """Per course, the ``k`` pairs of neighbouring words that stand together far more
    often than their words' frequencies explain, by the log-likelihood ratio.

    Pairs are counted before anything else is done, so a line is read once and only
    counts are moved. Pairs with a stop word count as neighbours but are no phrases.
    """
    pair = F.transform(F.sequence(F.lit(1), F.size("w") - 1), lambda i: F.struct(
        F.get("w", i - 1).alias("x"), F.get("w", i).alias("y")))
    pairs = (lines.select("course_id", words("line").alias("w")).where("size(w) > 1")
             .select("course_id", F.inline(pair)).groupBy("course_id", "x", "y").agg(F.count("*").alias("a")))
    with_sums = (pairs.withColumn("r", F.sum("a").over(Window.partitionBy("course_id", "x")))
                 .withColumn("c", F.sum("a").over(Window.partitionBy("course_id", "y"))))
    totals = pairs.groupBy("course_id").agg(F.sum("a").alias("n"))
    stop = bounded_broadcast(stop_word_set(boring_words))
    phrases = with_sums.join(totals, "course_id").where((F.col("a") >= 2) & (F.col("a") * F.col("n") > F.col("r") * F.col("c")))
    for side in ("x", "y"):
        phrases = phrases.join(stop.select(F.col("word").alias(side)), side, "left_anti")
    a, r, c, n = (F.col(x).cast("double") for x in "arcn")
    score = 2 * (_part(a, r * c / n) + _part(r - a, r * (n - c) / n) + _part(c - a, (n - r) * c / n)
                 + _part(n - r - c + a, (n - r) * (n - c) / n))
    scored = phrases.select("course_id", F.concat_ws(" ", "x", "y").alias("word"), "a", F.round(score, 4).alias("score"))
    top = top_words_per_group(scored, "course_id", k, "score")
    return top.join(scored.drop("score"), ["course_id", "word"]).select(
        "course_id", "position", F.col("word").alias("phrase"), F.col("a").alias("occurrences"), "score")


def ranked_files(index: DataFrame, lengths: DataFrame, query_words: list[str], k: int = 10) -> DataFrame:
    """The ``k`` files that fit some words best, by BM25 (k1 = 1.2, b = 0.75).

    ``index`` has word, file and occurrences, ``lengths`` the words of each file. Of an
    index sorted by word, only the parts that hold the words are read.
    """
    hits = index.where(F.col("word").isin(query_words)).select("word", "file", "occurrences")
    frequency = hits.groupBy("word").agg(F.count("*").alias("df"))
    corpus = lengths.agg(F.count("*").alias("files"), F.avg("length").alias("mean"))
    rarity = F.log(1 + (F.col("files") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    tf = F.col("occurrences")
    weight = rarity * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean")))
    scored = (hits.join(frequency, "word").join(lengths, "file").join(F.broadcast(corpus))
              .groupBy("file").agg(F.round(F.sum(weight), 6).alias("score"), F.count("*").cast("int").alias("matched_words")))
    best = scored.where("score > 0").orderBy(F.desc("score"), "file").limit(k)
    return best.withColumn("position", F.row_number().over(Window.orderBy(F.desc("score"), "file")))
