"""Keyed building blocks: per-key collections, salted counts for hot keys,
and a distributed global position (row number) over a sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import checkpoint_root


def collect_sorted_by_key(df: DataFrame, key: str, value: str, out: str = "values",
                          count_name: str | None = None) -> DataFrame:
    """Per key, the ascending array of distinct values (and optionally their
    number). Values are deduplicated on (key, value) first, so the shuffle
    spreads a hot key over many tasks and each collected list holds distinct
    values only; collect_list merges partial lists map-side."""
    distinct = df.select(key, value).where(F.col(value).isNotNull()).distinct()
    agg = distinct.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out))
    if count_name:
        agg = agg.withColumn(count_name, F.size(out).cast("bigint"))
    return agg


def salted_key_counts(df: DataFrame, key: str, buckets: int = 32,
                      distinct_of: str | None = None) -> DataFrame:
    """Row count per ``key`` (null key included as its own group) computed in
    two levels: first per (key, salt) with the salt taken from a row hash, so
    a key holding a large share of rows is spread over ``buckets`` tasks, then
    per key over at most ``buckets`` partial rows. The salt is a deterministic
    hash of the row, so a re-run task sends every row to the same bucket. With ``distinct_of``, the
    number of distinct non-null values of that column per key is added; its
    salt is the value's own hash, so each value lands in exactly one bucket
    and the per-bucket distinct counts add up exactly."""
    if buckets < 1:
        raise ValueError("buckets must be positive")
    cols = [c for c in df.columns]
    if distinct_of is None:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))
        partial = df.groupBy(key, salt.alias("_salt")).agg(F.count(F.lit(1)).alias("_n"))
        return partial.groupBy(key).agg(F.sum("_n").cast("bigint").alias("rows"))
    salt = F.pmod(F.xxhash64(F.col(distinct_of)), F.lit(buckets))
    partial = (df.groupBy(key, salt.alias("_salt"))
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.count_distinct(F.col(distinct_of)).alias("_d")))
    return partial.groupBy(key).agg(F.sum("_n").cast("bigint").alias("rows"),
                                    F.sum("_d").cast("bigint").alias("distinct"))


def global_position(df: DataFrame, order_cols: list, name: str = "position") -> DataFrame:
    """Add the 1-based place of every row in the total order ``order_cols``
    without moving all rows into one task: a range-partitioned sort, a
    per-partition row count (one small row per partition), running offsets
    over those counts, and a broadcast join of the offsets back. The sorted
    rows are checkpointed to the shared checkpoint folder so that both passes
    see the same partitioning. ``order_cols`` must make the order total."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = (df.orderBy(*order_cols)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_mid").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_part", "_mid", "_first", "_offset"))


def pairs_within_groups(df: DataFrame, group: str, item: str, weight: str | None = None,
                        chunk: int = 256) -> DataFrame:
    """Every unordered pair of distinct items that share a group, once per
    group: (group, item_a, item_b[, weight_a, weight_b]) with item_a < item_b.
    ``df`` holds one row per (group, item).

    A plain self-join on the group makes every pair of a large group in one
    task. Here each group of k items is cut into ceil(k / ``chunk``) chunks
    by a hash of the item, every row is copied to each chunk pair it belongs
    to, and the join key is (group, chunk pair) -- so no task ever pairs
    more than ``chunk`` x ``chunk`` rows, however large the group."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
    cols = [group, item] + ([weight] if weight else [])
    d = (df.select(*cols).join(sizes, group)
         .withColumn("_nb", F.ceil(F.col("_k") / F.lit(chunk)).cast("int"))
         .withColumn("_c", F.pmod(F.xxhash64(F.col(item)), F.col("_nb")).cast("int")))
    # A row of chunk c is the low side of pairs (c, c..nb-1) and the high
    # side of pairs (0..c, c).
    low = d.select(group, F.col("_c").alias("_lo"),
                   F.explode(F.sequence(F.col("_c"), F.col("_nb") - 1)).alias("_hi"),
                   F.col(item).alias("_a"), *([F.col(weight).alias("_wa")] if weight else []))
    high = d.select(group, F.explode(F.sequence(F.lit(0), F.col("_c"))).alias("_lo"),
                    F.col("_c").alias("_hi"),
                    F.col(item).alias("_b"), *([F.col(weight).alias("_wb")] if weight else []))
    joined = low.join(high, [group, "_lo", "_hi"])
    # Inside one chunk both orders meet; across chunks each pair meets once.
    keep = F.when(F.col("_lo") == F.col("_hi"), F.col("_a") < F.col("_b")).otherwise(
        F.col("_a") != F.col("_b"))
    a_first = F.col("_a") < F.col("_b")
    out = joined.where(keep).select(
        group,
        F.when(a_first, F.col("_a")).otherwise(F.col("_b")).alias(f"{item}_a"),
        F.when(a_first, F.col("_b")).otherwise(F.col("_a")).alias(f"{item}_b"),
        *([F.when(a_first, F.col("_wa")).otherwise(F.col("_wb")).alias(f"{weight}_a"),
           F.when(a_first, F.col("_wb")).otherwise(F.col("_wa")).alias(f"{weight}_b")] if weight else []))
    return out
