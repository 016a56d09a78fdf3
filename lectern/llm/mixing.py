"""Mix the sources of a corpus to target weights.

The mixture is made of blocks with equal numbers of words. Sources get whole
numbers of blocks by the highest quotients (Sainte-Laguë): the next block goes to
the source whose target, divided by one more than twice its blocks so far, is the
greatest. Nearly all blocks of a source have quotients that are sure to win; only
those about the last one that wins are compared, one or two for each source.

A source's documents are dealt into shards and laid end to end in a seeded order.
Each shard gets its part of the source's blocks, rounded in the same way, and
takes them in one run from a seeded start, after as many whole passes as the target
asks for. As the order is random, a run is as good a choice as single blocks, and it
cuts two documents of a shard at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_repeats: int) -> DataFrame:
    """Each source's target in words: its weight's part of the mixture, within its limit.

    ``sizes`` has source and size. Weights go to the sources by code point, null
    last, and start over after the last one. What sources at their limit leave
    over is shared among the others until none exceeds its own.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
                     .withColumn("weight", weight), "mixture-sources")
    limit = (most_repeats * F.col("source_size")).cast("double")
    words = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    word_price, n_before = 0.0, -1
    while True:
        full = F.col("weight") * word_price >= limit
        limits, weight_left, n_full = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.sum(F.when(~full, F.col("weight"))),
            F.count_if(full)).first()
        if n_full == n_before or weight_left is None:
            return sources.withColumn("target", F.least(F.col("weight") * word_price, limit))
        word_price, n_before = (words - limits) / weight_left, n_full


def apportioned(sources: DataFrame, block_words: int) -> DataFrame:
    """Add ``n_blocks``, whole numbers of blocks by highest quotients; ties go to the first source.

    At a price of a block somewhat above the average no more blocks are due than
    there are, and at one somewhat below it no fewer.
    """
    words, n = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")).first()
    blocks = round(words / block_words)

    def due(price: float) -> Column:
        return F.floor(F.col("target") / price + 0.5)

    sure = due(words / (blocks - n / 2)) if blocks > n / 2 else F.lit(0).cast("long")
    n_sure = sources.agg(F.coalesce(F.sum(sure), F.lit(0))).first()[0]
    claims = sources.where("target > 0").select(
        "source", "target", F.explode(F.sequence(sure, due(max(words, 1.0) / (blocks + n / 2 + 1)))).alias("k"))
    best = Window.orderBy((F.col("target") / (2 * F.col("k") + 1)).desc(), F.col("source").asc_nulls_last())
    won = (claims.withColumn("place", F.row_number().over(best)).where(F.col("place") <= blocks - n_sure)
           .groupBy(F.col("source").alias("winner")).agg(F.count("*").alias("more")))
    return (sources.join(won, F.col("source").eqNullSafe(F.col("winner")), "left")
            .withColumn("n_blocks", sure + F.coalesce("more", F.lit(0))).drop("winner", "more"))


def mix_sources(documents: DataFrame, weights: list[float], share: float = 1.0, most_repeats: int = 2,
                block_words: int = 32, shard_docs: int = 512, seed: int = 0) -> DataFrame:
    """How much of each document a mixture of the sources takes.

    ``documents`` has doc_id, source and text. The mixture has ``share`` times the
    words of all documents, and takes none more than ``most_repeats`` times. Returns
    a row for each document: doc_id, size (words), source_size, target (words of
    its source in the mixture), taken (words, repeats counted), passes (how often
    the whole document is taken), part_start and part_words (the run of words taken
    once more). A null text has no words, and documents without a source are a
    source of their own. The same rows and seed give the same mixture.
    """
    code = F.xxhash64(F.lit(seed), "doc_id", "text")
    sizes = stored(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        code.alias("code")), "document-sizes")
    sources = stored(apportioned(source_targets(sizes, weights, share, most_repeats), block_words)
                     .withColumnRenamed("source", "of"), "mixture-blocks")

    shard = F.pmod("code", F.ceil(F.col("n_docs") / shard_docs))
    dealt = (sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", shard))
    in_shard = Window.partitionBy("of", "shard")
    in_order = in_shard.orderBy(F.xxhash64("code"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    laid = (dealt.withColumn("shard_size", F.sum("size").over(in_shard))
            .withColumn("start", F.sum("size").over(in_order) - F.col("size"))
            .withColumn("held", F.ceil(F.col("shard_size") / block_words)))
    quota = F.least(F.floor(F.col("n_blocks") * F.col("shard_size") / F.col("source_size") + 0.5),
                    most_repeats * F.col("held"))
    laid = laid.withColumn("quota", F.when(F.col("held") > 0, quota).otherwise(0)) \
        .withColumn("passes", F.when(F.col("held") > 0, F.expr("quota div held")).otherwise(0)) \
        .withColumn("run", F.col("quota") - F.col("passes") * F.col("held"))
    first = block_words * F.pmod(F.xxhash64(F.lit(seed), "of", "shard"), F.col("held") - F.col("run") + 1)
    part_start = F.greatest(first - F.col("start"), F.lit(0))
    part_end = F.least(first + block_words * F.col("run") - F.col("start"), F.col("size"))
    taken_once = F.greatest(part_end - part_start, F.lit(0))
    return laid.select(
        "doc_id", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + taken_once).alias("taken"), "passes",
        F.when(taken_once > 0, part_start).alias("part_start"), taken_once.alias("part_words"))
