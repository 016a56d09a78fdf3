"""Heavy hitters in one pass with bounded memory, from Spark's frequent-items sketch.

Every task keeps a sketch of at most ``tracked`` words, and only the sketches
are shuffled and merged. With room for ``tracked`` words an estimate exceeds the
true count by less than 3.5 / ``tracked`` of all words, and is never below it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(word_rows: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Words whose estimated count reaches ``support`` of all words.

    Holds every word that truly reaches it, and none below ``support`` less the
    error. Null words are not counted.
    """
    # Twice the words that can reach the support: room for those just below it.
    k = 2 * math.ceil(1 / support)
    found = word_rows.where("word is not null").agg(
        F.expr(f"approx_top_k(word, {k}, {max(tracked, k)})").alias("top"), F.count("word").alias("total"))
    return (found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= support * F.col("total"))
            .select(F.col("t.item").alias("word"), F.col("t.count").alias("approx_occurrences")))


def daily_viewer_sketches(views: DataFrame, precision: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the viewers of each day: (day, viewers).

    Sketches of some kilobytes can be stored and merged for any span of days. With
    a precision of 14 an estimate is within 2 percent in nearly all cases.
    """
    return (views.where("user_id is not null and viewed_at is not null")
            .groupBy(F.to_date("viewed_at").alias("day"))
            .agg(F.hll_sketch_agg("user_id", precision).alias("viewers")))


def viewers_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct viewers from one day to another, both included, as one row."""
    return sketches.where(F.col("day").between(first, last)).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("viewers")), F.lit(0)).cast("double").alias("viewers"))


def rolling_viewers(sketches: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per day, the estimated distinct viewers of the last so many days (``viewers_7d``, ...)."""
    out = sketches.select("day")
    for days in spans:
        sent = sketches.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "viewers")
        estimate = F.hll_sketch_estimate(F.hll_union_agg("viewers")).cast("double").alias(f"viewers_{days}d")
        out = out.join(sent.groupBy("day").agg(estimate), "day")
    return out
