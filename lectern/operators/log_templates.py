"""Group log lines into templates whose variable parts are words as well as numbers.

Lines of the same level and number of words go down a prefix tree, word by word.
At each node, words that many of its lines have lead to nodes of their own, and
all others are taken for values and share one. The lines that end in the same
place form a template: the words that all of them have, with ``<*>`` for the rest.

Only distinct lines go down the tree, with their numbers and event times masked.
Each step is a sum by node and word, which is spread by both. A tree step writes
its result to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.logs import untimed
from lectern.session import stored

ANY = "<*>"


def _masked_lines(logs: DataFrame) -> DataFrame:
    """Distinct masked lines per host: level (upper case, empty if none), words, counts and times."""
    level = F.regexp_extract("line", r"^\s*(\w+):", 1)
    message = F.regexp_replace(untimed("line"), r"^\s*\w+:", "")
    words = F.transform(F.filter(F.split(message, r"\s+"), lambda w: w != ""),
                        lambda w: F.when(w.rlike("[0-9]"), ANY).otherwise(w))
    return logs.where("line is not null").groupBy(F.upper(level).alias("level"), words.alias("words"), "host").agg(
        F.count("*").alias("lines"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))


def log_templates(logs: DataFrame, depth: int = 8, min_share: float = 0.1, max_words: int = 8) -> DataFrame:
    """Templates with their lines, hosts, and first and last arrival.

    The first ``depth`` words of a message decide where it belongs. A node with
    more than ``max_words`` different words keeps only those that at least
    ``min_share`` of its lines have. Null lines are left out.
    """
    rows = stored(_masked_lines(logs).withColumn("node", F.xxhash64("level", F.size("words"))), "log-lines")
    longest = rows.agg(F.max(F.size("words"))).first()[0] or 0
    for at in range(min(depth, longest)):
        here = rows.withColumn("word", F.get("words", F.lit(at)))
        by_word = here.where("word is not null").groupBy("node", "word").agg(F.sum("lines").alias("n"))
        nodes = by_word.groupBy("node").agg(F.sum("n").alias("all"), F.count("*").alias("different"))
        kept = (by_word.join(nodes, "node")
                .where((F.col("different") <= max_words) | (F.col("n") >= min_share * F.col("all")))
                .select("node", "word", F.col("word").alias("branch")))
        rows = stored(
            here.join(kept, ["node", "word"], "left")
            .withColumn("node", F.when(F.col("word").isNull(), F.col("node")).otherwise(
                F.xxhash64("node", F.coalesce("branch", F.lit(ANY))))).drop("word", "branch"), "log-tree")

    same = F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(ANY)
    texts = (rows.select("node", F.posexplode("words").alias("at", "word"))
             .groupBy("node", "at").agg(same.alias("word"))
             .groupBy("node").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
             .select("node", F.array_join("words.word", " ").alias("template")))
    totals = rows.groupBy("node", "level").agg(
        F.sum("lines").alias("line_count"), F.count_distinct("host").alias("hosts"),
        F.min("first").alias("first_received_at"), F.max("last").alias("last_received_at"))
    return totals.join(texts, "node", "left").select(
        "level", F.coalesce("template", F.lit("")).alias("template"), "line_count", "hosts",
        "first_received_at", "last_received_at")
