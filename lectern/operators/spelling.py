"""Rare words that are probably misspelt versions of frequent ones.

Words within two edits are found without comparing all pairs. Each word has a
few keys, and two words so close always share one:

- Short words: what is left of the word after deleting up to two characters. Two
  edits are undone by at most two deletions on either side.
- Long words, which would have very many of those: the frequent word is cut in
  three, and two edits leave one of the parts whole, at most two places away.

Words that share a key are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
# Rare words up to this length are found by deletions, longer ones by parts.
SHORT = 16


def _shorter_by_one(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def _with_deletions(word: Column) -> Column:
    one = _shorter_by_one(word)
    return F.array_distinct(F.concat(F.array(word), one, F.flatten(F.transform(one, _shorter_by_one))))


def _part(word: Column, length: Column, k: int, shift: int = 0) -> Column:
    """Part k of three of a word of ``length``, read ``shift`` places further on."""
    begin, end = F.floor(length * k / 3).cast("int"), F.floor(length * (k + 1) / 3).cast("int")
    return F.concat_ws("|", length, F.lit(k), F.substring(word, begin + 1 + shift, end - begin))


def _keys_of_rare(word: Column) -> Column:
    near = range(-EDITS, EDITS + 1)
    parts = F.array(*[_part(word, F.length(word) + more, k, shift)
                      for more in near for k in range(3) for shift in near])
    return F.when(F.length(word) <= SHORT, _with_deletions(word)).otherwise(F.array_distinct(parts))


def _keys_of_frequent(word: Column) -> Column:
    none = F.array().cast("array<string>")
    parts = F.array(*[_part(word, F.length(word), k) for k in range(3)])
    return F.concat(F.when(F.length(word) <= SHORT + EDITS, _with_deletions(word)).otherwise(none),
                    F.when(F.length(word) > SHORT - EDITS, parts).otherwise(none))


def misspelt(counts: DataFrame, min_length: int = 5, times: int = 10) -> DataFrame:
    """Rows of ``counts`` (word, occurrences, ...) with the word that was probably meant.

    That is a word within two edits that occurs at least ``times`` as often: the
    closest, then the most frequent, then the first. Words under ``min_length``
    characters are not suspected, but can be meant.
    """
    rare = counts.where(F.length("word") >= min_length).select(
        "word", "occurrences", F.explode(_keys_of_rare(F.col("word"))).alias("key"))
    frequent = counts.where((F.col("occurrences") >= times) & (F.length("word") >= min_length - EDITS)).select(
        F.col("word").alias("meant"), F.col("occurrences").alias("meant_occurrences"),
        F.explode(_keys_of_frequent(F.col("word"))).alias("key"))
    best = F.min(F.struct("distance", (-F.col("meant_occurrences")).alias("rarity"), "meant"))
    found = (rare.join(frequent, "key").where(F.col("meant_occurrences") >= times * F.col("occurrences"))
             .withColumn("distance", F.levenshtein("word", "meant")).where(F.col("distance") <= EDITS)
             .groupBy("word").agg(best.alias("best")))
    return counts.join(found, "word").select(
        *counts.columns, F.col("best.meant").alias("suggestion"),
        (-F.col("best.rarity")).alias("suggestion_occurrences"), F.col("best.distance").alias("distance"))
