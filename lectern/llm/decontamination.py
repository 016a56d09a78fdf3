"""Find benchmark items inside documents.

A document holds an item if some stretch of it, as many words long as the item,
has a weighted similarity of at least ``threshold`` with it: over the runs of
five consecutive words, the shared occurrences divided by all occurrences.

1. Windows: a stretch can only qualify if it shares a run with an item of its
   length, and moving it to begin with its first shared run never lowers the
   similarity. So item-sized windows are taken at every place where a run of an
   item of that size begins, and nowhere else.
2. Each window and item gets a 63-bit SimHash of its words. Fingerprints are cut
   into one block more than the greatest allowed distance, so two within that
   distance agree in a block. A window that qualifies begins with a run of its
   item, so a join on (size, first run, block, its bits) meets every such pair,
   and only windows and items that share words.
3. Pairs within the distance are verified by their exact similarity.

Words are lower-cased. A text under five words is one run, its whole sequence,
so an item that short is only found in a document that says just that. Null and
empty texts and items match nothing. Repeated ids are judged row by row, and a
document is reported if any row with its id holds an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.tables import small_side
from lectern.session import stored

RUN = 5
LANES, LANE_BITS = 3, 21  # 63 bits; counts of up to 2^21 words fit in a lane
# At a similarity of 0.8, about 1 in 50,000 pairs of long texts is further apart.
RADIUS = 22
# Rows of (run, size) or of places of documents that may be sent to every executor.
MAX_BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def runs(sequence: Column) -> Column:
    """Hashes of all runs of five words, or of the whole sequence if it is shorter."""
    hashes = F.transform(sequence, lambda w, i: F.xxhash64(
        w, *[F.get(sequence, i + k) for k in range(1, RUN)]))
    return F.slice(hashes, 1, F.greatest(F.size(sequence) - RUN + 1, F.lit(1)))


def with_fingerprint(windows: DataFrame, key: list[str]) -> DataFrame:
    """Add the SimHash of the array column ``sequence`` to rows told apart by ``key``."""
    mask = sum(1 << (LANE_BITS * lane) for lane in range(LANES))
    bits = windows.select(*key, F.explode("sequence").alias("term")).withColumn(
        "hash", F.xxhash64("term"))
    sums = bits.groupBy(*key).agg(F.count("*").alias("n"), *[
        F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(mask))).alias(f"sum{k}")
        for k in range(LANE_BITS)])
    fingerprint = F.lit(0).cast("long")
    for k in range(LANE_BITS):
        for lane in range(LANES):
            count = F.shiftrightunsigned(f"sum{k}", LANE_BITS * lane).bitwiseAND(
                F.lit((1 << LANE_BITS) - 1))
            fingerprint = fingerprint + F.when(2 * count > F.col("n"),
                                               F.lit(1 << (k + LANE_BITS * lane))).otherwise(F.lit(0))
    return sums.select(*key, fingerprint.alias("fingerprint"))


def blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint's blocks, one more than ``radius``, as (number, bits)."""
    total = LANES * LANE_BITS
    edges = [total * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
        for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
               item_text: str = "text", item_key: str = "item_id", threshold: float = 0.8,
               radius: int = RADIUS) -> DataFrame:
    """One row per document and item it holds: key, item key, word (where, from 0), similarity."""
    place = F.xxhash64(F.col(key), F.col(text))
    items = stored(
        benchmark.select(F.col(item_key).alias("item"), words(F.col(item_text)).alias("sequence"))
        .where(F.size("sequence") > 0).distinct()
        .withColumn("item_place", F.xxhash64("item", "sequence"))
        .withColumn("runs", runs(F.col("sequence"))).withColumn("size", F.size("sequence")),
        "benchmark-items")
    item_runs = stored(items.select(F.explode("runs").alias("run"), "size").distinct(),
                       "benchmark-runs")

    read = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"), place.alias("place"))
    found = (read.select("place", words(F.col("text")).alias("sequence"))
             .select("place", F.posexplode(runs(F.col("sequence"))).alias("word", "run"))
             .join(small_side(item_runs, MAX_BROADCAST_ROWS), "run")
             .groupBy("place").agg(F.collect_set(F.struct("word", "size")).alias("windows")))
    found = stored(found, "benchmark-hits")
    # A document has any number of windows, so only the places are sent to every executor.
    hit = read.join(small_side(found.select("place"), MAX_BROADCAST_ROWS), "place", "left_semi")
    windows = stored(
        hit.dropDuplicates(["place"]).join(found.hint("merge"), "place")
        .select("doc", "place", words(F.col("text")).alias("all"), "windows")
        .select("doc", "place", "all", F.explode("windows").alias("window"))
        .select("doc", "place", "window.word", "window.size",
                F.slice("all", F.col("window.word") + 1, F.col("window.size")).alias("sequence"))
        .withColumn("first_run", runs(F.col("sequence"))[0]), "benchmark-windows")

    window_key = ["place", "word", "size"]
    seen = with_fingerprint(windows, [*window_key, "first_run"])
    wanted = with_fingerprint(items, ["item_place", "size"]).withColumnRenamed("fingerprint", "other").join(
        items.select("item_place", F.explode(F.array_distinct("runs")).alias("first_run")), "item_place")
    near = (seen.withColumn("b", F.explode(blocks(F.col("fingerprint"), radius)))
            .join(wanted.withColumn("b", F.explode(blocks(F.col("other"), radius))), ["size", "first_run", "b"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius)
            .select(*window_key, "item_place").distinct())

    pair = [*window_key, "item_place"]
    counted = (near.join(windows, window_key)
               .select("doc", *pair, F.explode(runs(F.col("sequence"))).alias("run"), F.lit(1).alias("a"),
                       F.lit(0).alias("b"))
               .unionByName(near.join(windows.select("doc", *window_key), window_key)
                            .join(items.select("item_place", "runs"), "item_place")
                            .select("doc", *pair, F.explode("runs").alias("run"), F.lit(0).alias("a"),
                                    F.lit(1).alias("b")))
               .groupBy("doc", *pair, "run").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
               .groupBy("doc", *pair)
               .agg((F.sum(F.least("a", "b")) / F.sum(F.greatest("a", "b"))).alias("similarity")))
    best = F.max(F.struct("similarity", (-F.col("word")).alias("before")))
    return (counted.where(F.col("similarity") >= threshold)
            .join(items.select("item_place", "item"), "item_place")
            .groupBy("doc", "item").agg(best.alias("best"))
            .select(F.col("doc").alias(key), F.col("item").alias(item_key),
                    (-F.col("best.before")).alias("word"), F.col("best.similarity").alias("similarity")))


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                  key: str = "doc_id", **options: object) -> DataFrame:
    """The documents that hold no benchmark item, judged row by row, also where ids are null or repeated."""
    row = F.xxhash64(F.col(key), F.col(text))
    rows = documents.select(row.alias("row"), F.col(text).alias("text"))
    held = find_leaks(rows, benchmark, "text", "row", **options).select(F.col("row").alias("leaking")).distinct()
    return documents.join(held, row == F.col("leaking"), "left_anti")
