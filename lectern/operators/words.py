"""Subtitle words: normalise, tokenise, drop or keep stop words, count, rank.

Lines are normalised and split on the JVM side; words are counted with a
partial (map-side) aggregate, so the shuffle carries one row per distinct word
per task rather than one per occurrence. The stop-word list is a fixed-size
catalog and is broadcast after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import NON_LETTER_PATTERN, split_tokens, words
from lectern.operators.joins import bounded_broadcast

# The stop-word list is small by design; more rows than this means the wrong
# table was passed, and the anti join then shuffles instead of broadcasting.
STOP_WORDS_BROADCAST_ROWS = 1_000_000


def stop_word_set(boring_words: DataFrame) -> DataFrame:
    """The list as a set of exact strings: verbatim (not trimmed, not
    case-folded), the empty string included, repeated lines once."""
    return boring_words.select("word").where(F.col("word").isNotNull()).distinct()


def line_words(lines: DataFrame, keep: list[str] | None = None, line_col: str = "line",
               pattern: str = NON_LETTER_PATTERN) -> DataFrame:
    """One row per word of each line: the non-empty pieces of the normalised
    line split at single spaces (tabs stay inside words)."""
    keep = keep or []
    return lines.select(*keep, F.explode(words(line_col, pattern)).alias("word"))


def remove_stop_words(word_rows: DataFrame, boring_words: DataFrame) -> DataFrame:
    """Words that equal no stop word exactly (anti join, repeats kept)."""
    stop = bounded_broadcast(stop_word_set(boring_words), STOP_WORDS_BROADCAST_ROWS)
    return word_rows.join(stop, "word", "left_anti")


def keep_stop_words(word_rows: DataFrame, boring_words: DataFrame) -> DataFrame:
    """Words that equal some stop word exactly (semi join, repeats kept)."""
    stop = bounded_broadcast(stop_word_set(boring_words), STOP_WORDS_BROADCAST_ROWS)
    return word_rows.join(stop, "word", "left_semi")


def count_words(word_rows: DataFrame, keys: list[str] | None = None,
                name: str = "occurrences") -> DataFrame:
    keys = keys or []
    return word_rows.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias(name))


def content_words(lines: DataFrame, boring_words: DataFrame | None,
                  keep: list[str] | None = None) -> DataFrame:
    rows = line_words(lines, keep)
    return remove_stop_words(rows, boring_words) if boring_words is not None else rows


def word_counts(lines: DataFrame, boring_words: DataFrame | None) -> DataFrame:
    """Occurrences of every distinct word (stop words removed when a list is given)."""
    return count_words(content_words(lines, boring_words))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word ascending (code points)."""
    return counts.orderBy(F.desc("occurrences"), F.asc("word")).limit(k)


def rarest_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` least frequent words, ties by word ascending."""
    return counts.orderBy(F.asc("occurrences"), F.asc("word")).limit(k)


def top_words_per_group(counts: DataFrame, group: str, k: int = 10,
                        score: str = "occurrences") -> DataFrame:
    """Per group, the ``k`` highest-scoring words with their 1-based position.
    The filter on row_number lets Spark cut each group to ``k`` rows before
    the shuffle (a partial window group limit)."""
    w = Window.partitionBy(group).orderBy(F.desc(score), F.asc("word"))
    return (counts.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select(group, F.col("position").cast("int").alias("position"), "word", score))


def derive_stop_words(lines: DataFrame, group: str = "course_id") -> DataFrame:
    """Words that occur in at least one line of every group; ``courses`` is
    the number of groups. (group, word) pairs are deduplicated before the
    per-word count, and the number of groups is one aggregate row joined on a
    constant key."""
    pairs = line_words(lines, [group]).distinct()
    per_word = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("courses"))
    n_groups = lines.select(group).distinct().agg(F.count(F.lit(1)).alias("_groups"))
    return (per_word.join(F.broadcast(n_groups), F.col("courses") == F.col("_groups"))
            .select("word", F.col("courses").cast("bigint")))


def tokens_with_index(lines: DataFrame, keep: list[str], line_col: str = "line",
                      drop_trailing_empty: bool = True) -> DataFrame:
    """One row per token with its 0-based index, split at single spaces.
    ``drop_trailing_empty`` gives Java split semantics (empty line -> one
    empty token, all-space line -> none)."""
    from lectern.functions.text import split_all
    arr = split_tokens(line_col) if drop_trailing_empty else split_all(line_col)
    return lines.select(*keep, F.posexplode(arr).alias("token_index", "token")).withColumn(
        "token_index", F.col("token_index").cast("int"))


def token_length_histogram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tokens per length in code points."""
    toks = lines.select(F.explode(split_tokens(line_col)).alias("token"))
    return (toks.groupBy(F.char_length("token").cast("int").alias("length"))
            .agg(F.count(F.lit(1)).alias("tokens")))


def line_field_counts(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Number of pieces of each raw line split at single spaces, all kept."""
    from lectern.functions.text import split_all
    return lines.select(*keep, F.size(split_all(line_col)).cast("int").alias("fields"))
