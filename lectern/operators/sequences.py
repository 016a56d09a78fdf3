"""Ordered per-key sequences (a user's plays, a file's lines) without putting
a whole key into one task.

A plain ``Window.partitionBy(user)`` sorts every play of a user in one task,
which stalls on a key that holds a large share of all rows. Two ways round
it are here. The default one sorts globally (range partitioning from a
sample splits any key over many tasks), numbers the sorted rows, finds a
row's predecessor by an equi-join on the number and carries running values
along fixed-size blocks of numbers. The ``*_by_hour`` variants split each
key into ordered time buckets, run the window inside each (key, bucket) and
stitch bucket edges with a second window over one summary row per bucket:
one shuffle, for inputs where no single bucket is huge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.times import hour_start


def previous_in_order(df: DataFrame, key: str, bucket: Column, order: list[str],
                      value: str, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same ``key`` in
    ``order`` (null for the first row). ``bucket`` must be non-decreasing in
    ``order`` within a key."""
    b = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    b = b.withColumn("_prev", F.lag(value).over(w_in)).withColumn(
        "_first", F.row_number().over(w_in) == 1)
    last_of_bucket = (b.groupBy(key, "_bucket")
                      .agg(F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
                           .alias("_last")))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    carry = last_of_bucket.select(key, "_bucket", F.lag("_last").over(w_b).getField("_v").alias("_carry"))
    return (b.join(carry, [key, "_bucket"])
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
            .drop("_bucket", "_prev", "_first", "_carry"))


def next_in_order(df: DataFrame, key: str, bucket: Column, order: list[str],
                  value: str, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same ``key`` in
    ``order`` (null for the last row)."""
    b = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    # Both functions share one window (one sort), so tied rows agree on
    # which of them is last.
    b = b.withColumn("_next", F.lead(value).over(w_in)).withColumn(
        "_last", F.lead(F.lit(1)).over(w_in).isNull())
    first_of_bucket = (b.groupBy(key, "_bucket")
                       .agg(F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
                            .alias("_head")))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    carry = first_of_bucket.select(key, "_bucket", F.lead("_head").over(w_b).getField("_v").alias("_carry"))
    return (b.join(carry, [key, "_bucket"])
            .withColumn(out, F.when(F.col("_last"), F.col("_carry")).otherwise(F.col("_next")))
            .drop("_bucket", "_next", "_last", "_carry"))


def sessions_by_hour(plays: DataFrame, gap_minutes: int = 30, distinct_on: list[str] | None = None) -> DataFrame:
    """Group each user's plays into sessions: a play more than ``gap_minutes``
    after the user's previous play starts a new session. Input columns:
    user_id, chapter_id, viewed_at (non-null); with ``distinct_on``, rows
    equal on those columns count once. One row per session.

    One shuffle places every (user, hour) bucket in one task; exact
    repeats are dropped, the in-bucket gaps found and the bucket summaries
    taken on that same partitioning. Only the small per-bucket rows move
    again, to pass the previous bucket's last play and the latest session
    start forward along each user's buckets."""
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    base = plays.withColumn("_bucket", hour_start("viewed_at")).repartition("user_id", "_bucket")
    if distinct_on:
        # _bucket follows from viewed_at; keeping it in the key lets the
        # deduplication run on the (user, bucket) partitioning.
        base = base.dropDuplicates(list(distinct_on) + ["_bucket"])
    base = base.select("user_id", "_bucket", "chapter_id", "viewed_at")
    by_user = Window.partitionBy("user_id").orderBy("_bucket")
    bucket_edges = (base.groupBy("user_id", "_bucket").agg(F.max("viewed_at").alias("_last"))
                    .select("user_id", "_bucket", F.lag("_last").over(by_user).alias("_prev_last")))
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("viewed_at")
    rows = (base.join(bucket_edges, ["user_id", "_bucket"])
            .withColumn("_prev", F.coalesce(F.lag("viewed_at").over(in_bucket), F.col("_prev_last")))
            .withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("viewed_at") > F.col("_prev") + gap),
                                         F.col("viewed_at")))
            .withColumn("_run", F.max("_start").over(
                in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow))))
    carried = (rows.groupBy("user_id", "_bucket").agg(F.max("_start").alias("_mark"))
               .select("user_id", "_bucket", F.max("_mark").over(
                   by_user.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")))
    tagged = rows.join(carried, ["user_id", "_bucket"]).select(
        "user_id", "chapter_id", "viewed_at", F.coalesce("_run", "_carry").alias("session_start"))
    return (tagged.groupBy("user_id", "session_start")
            .agg(F.max("viewed_at").alias("session_end"),
                 F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("chapter_id").alias("chapters")))


def transitions_by_hour(plays: DataFrame) -> DataFrame:
    """Each user's consecutive plays a -> b (ordered by viewed_at, then
    chapter_id) with a != b, counted per (src, dst), on (user, hour) buckets."""
    bucket = hour_start("viewed_at")
    nxt = next_in_order(plays, "user_id", bucket, ["viewed_at", "chapter_id"], "chapter_id", "next_chapter")
    return (nxt.where(F.col("next_chapter").isNotNull() & (F.col("next_chapter") != F.col("chapter_id")))
            .groupBy(F.col("chapter_id").alias("src"), F.col("next_chapter").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def ordered_with_neighbours(rows: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """Sort ``rows`` globally by ``order`` and give each row a dense
    sequence number ``_seq`` plus the ``keep`` columns of the row just before
    it (``_prev_<col>``, null for the first row).

    The sort is range-partitioned from a sample, so a key holding a large
    share of all rows is split across many tasks instead of landing in one.
    Sequence numbers come from the sorted partitions (checkpointed so that
    every later pass sees the same rows and numbers); the previous row is
    found by an equi-join on the sequence number, which no key can skew."""
    from lectern.operators.keyed import global_position
    numbered = global_position(rows, order, "_seq")
    prev = numbered.select((F.col("_seq") + 1).alias("_seq"),
                           *[F.col(c).alias(f"_prev_{c}") for c in keep])
    return numbered.join(prev, "_seq", "left")


def running_max_in_order(df: DataFrame, seq: str, value: Column, out: str,
                         rows_per_block: int = 1 << 20) -> DataFrame:
    """Add ``out`` = the maximum of ``value`` over all rows with a sequence
    number at or below this row's. Rows are cut into fixed-size blocks of
    consecutive sequence numbers (so every block is the same size, whatever
    the keys); the window runs inside each block and the maxima of earlier
    blocks are carried in from one small row per block."""
    b = df.withColumn("_block", F.floor(F.col(seq) / rows_per_block)).withColumn("_v", value)
    w_in = Window.partitionBy("_block").orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_run", F.max("_v").over(w_in))
    blocks = b.groupBy("_block").agg(F.max("_v").alias("_m"))
    w_b = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("_block", F.max("_m").over(w_b).alias("_carry"))
    return (b.join(carry, "_block")
            .withColumn(out, F.greatest("_run", "_carry"))
            .drop("_block", "_v", "_run", "_carry"))


def sessions(plays: DataFrame, gap_minutes: int = 30, distinct_on: list[str] | None = None) -> DataFrame:
    """Group each user's plays into sessions: a play more than ``gap_minutes``
    after the user's previous play starts a new session. Input columns:
    user_id, chapter_id, viewed_at (non-null); with ``distinct_on``, rows
    equal on those columns count once. One row per session.

    Computed on a global sort by (user, time): the range partitioning splits
    any user, however many plays, over many tasks, and the previous play and
    the running session start are found by sequence number, so no key and no
    time bucket is ever handled by a single task. ``sessions_by_hour`` gives
    the same result with one shuffle when no single (user, hour) is huge."""
    if distinct_on:
        plays = plays.dropDuplicates(list(distinct_on))
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    rows = plays.select("user_id", "chapter_id", "viewed_at")
    seq = ordered_with_neighbours(rows, ["user_id", "viewed_at", "chapter_id"], ["user_id", "viewed_at"])
    starts = seq.withColumn("_start", F.when(
        F.col("_prev_user_id").isNull() | (F.col("_prev_user_id") != F.col("user_id")) |
        (F.col("viewed_at") > F.col("_prev_viewed_at") + gap), F.col("viewed_at")))
    # Sorted by user first, the latest (user, start) pair at or before a row
    # is always the row's own user's latest session start.
    tagged = running_max_in_order(starts, "_seq", F.struct("user_id", "_start").alias("s"), "_latest")
    tagged = tagged.withColumn("session_start", F.col("_latest._start"))
    return (tagged.groupBy("user_id", "session_start")
            .agg(F.max("viewed_at").alias("session_end"),
                 F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("chapter_id").alias("chapters")))


def transitions(plays: DataFrame) -> DataFrame:
    """Each user's consecutive plays a -> b (ordered by viewed_at, then
    chapter_id) with a != b, counted per (src, dst). Computed on a global
    sort, so no user is handled by a single task; pairs are counted with a
    partial aggregate."""
    rows = plays.select("user_id", "chapter_id", "viewed_at")
    seq = ordered_with_neighbours(rows, ["user_id", "viewed_at", "chapter_id"], ["user_id", "chapter_id"])
    return (seq.where((F.col("_prev_user_id") == F.col("user_id")) &
                      (F.col("_prev_chapter_id") != F.col("chapter_id")))
            .groupBy(F.col("_prev_chapter_id").alias("src"), F.col("chapter_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))
