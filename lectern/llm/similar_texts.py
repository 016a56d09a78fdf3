"""Join texts whose sets of word runs are similar, and name the groups they form.

A text's set holds the hashes of its runs of five consecutive words. Two texts
are linked if their sets' Jaccard similarity reaches the threshold. The result
names each text's component of links; it does not list all links, so a group of
n near copies costs about n comparisons and not n squared.

1. Equal sets are one from here on.
2. Each set has a sketch: all its hashes if it is small, else those below a
   limit that leaves some 50 to 100. Sets of similar size use the same limit. In
   order of their frequency in the corpus, a sketch's first hashes must contain
   one that a similar set's first hashes also have, as they cannot all be among
   the few that differ. Most sets have only unique hashes there and are done.
3. A set is compared with the one that most of its first hashes point to.
   Links found partition the sets into groups.
4. Sets that share first hashes with another group are looked at with all their
   hashes. The token-group matrix holds the union of each group's first hashes
   and bounds the overlap of a set with any member. Only groups where that is
   enough are opened, and the members that share a first hash are compared.

Comparisons use the whole sets and are exact. A sampled sketch can hide a link
at the very threshold with a chance below one in a million; sets under 96
hashes are never sampled.

A text under five words has one run, its whole sequence. Null and empty texts
have an empty set and are linked with nothing, and neither are rows with a null
id. Rows with equal ids are linked like others, and each is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.hashing import Words, chunks, mix, shingles
from lectern.llm.tables import join_groups, small_side
from lectern.operators.graph import connected_components
from lectern.session import stored

SKETCH = 48
# Share of a sampled sketch that a similar set surely has, at a similarity of 0.8.
SURE_SHARE = 0.45
# Rows of a few numbers that may be sent to every executor.
MAX_BROADCAST_ROWS = 500_000


def _level(n: int) -> int:
    """How many times a set of n hashes is halved for its sketch."""
    return max(0, (n // SKETCH).bit_length() - 1) if n >= 2 * SKETCH else 0


def sketches(hashes: np.ndarray, threshold: float) -> list[tuple[int, int, np.ndarray]]:
    """(hashes, hashes surely shared with a similar set, the hashes) for each size limit.

    ``hashes`` is sorted. A set near the end of a size class has a sketch of the
    next class as well, to be compared with larger sets. Hashes are changed by
    class, so that sketches meet only within one.
    """
    n, out = len(hashes), []
    for level in sorted({_level(n), _level(int(n / threshold))}):
        own = hashes[:np.searchsorted(hashes, np.uint64(2**(64 - level) - 1), side="right")]
        if len(own):
            sure = -int(-threshold * n // 1) if not level else int(
                SURE_SHARE * threshold / 0.8 * len(own))
            out.append((len(own), max(1, sure), mix(own ^ np.uint64(level))))
    return out


def text_sets(documents: DataFrame, text: str, key: str, run: int, threshold: float) -> DataFrame:
    """Per row: key, n (set size), set_id (equal for equal sets, null if empty), sketches."""
    sketch = pa.struct([("size", pa.int32()), ("sure", pa.int32()), ("hashes", pa.list_(pa.int64()))])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in chunks(batch["text"]):
                hashes, first = shingles(Words(data, offsets), run)
                sizes, ids, held = [], [], []
                for a, b in zip(first[:-1], first[1:], strict=True):
                    own = distinct(hashes[a:b])
                    sizes.append(len(own))
                    ids.append(set_id(own))
                    held.append([{"size": n, "sure": s, "hashes": h.view(np.int64)}
                                 for n, s, h in sketches(own, threshold)])
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(at, len(sizes)), pa.array(sizes, pa.int64()),
                     pa.array(ids, pa.int64()), pa.array(held, pa.list_(sketch))],
                    names=["key", "n", "set_id", "sketches"])

    read = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return read.mapInArrow(
        summed, f"key {read.schema['key'].dataType.simpleString()}, n long, set_id long, "
                "sketches array<struct<size: int, sure: int, hashes: array<long>>>")


def distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def set_id(hashes: np.ndarray) -> int | None:
    if not len(hashes):
        return None
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64)])).view(np.int64)[0])


def whole_sets(documents: DataFrame, wanted: DataFrame, text: str, key: str, run: int) -> DataFrame:
    """(set_id, hashes) of the sets in ``wanted`` (set_id, key), read from one text each."""
    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in chunks(batch["text"]):
                hashes, first = shingles(Words(data, offsets), run)
                own = [distinct(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_id(x) for x in own], pa.int64()),
                     pa.array([x.view(np.int64) for x in own], pa.list_(pa.int64()))],
                    names=["set_id", "hashes"])

    read = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return (read.join(small_side(wanted, MAX_BROADCAST_ROWS), "key").select("text")
            .mapInArrow(read_sets, "set_id long, hashes array<long>")
            .where("set_id is not null").dropDuplicates(["set_id"]))


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of set ids whose whole sets are similar enough."""
    others = sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("other")).join(
        small_side(stored(pairs.select("b").distinct(), "other-sets"), MAX_BROADCAST_ROWS), "b")
    shared = F.size(F.array_intersect("hashes", "other"))
    total = F.size("hashes") + F.size("other") - shared
    return (sets.join(small_side(pairs, MAX_BROADCAST_ROWS), F.col("set_id") == F.col("a"))
            .select("a", "b", "hashes")
            .join(others, "b")
            .where(100 * shared >= round(100 * threshold) * total).select("a", "b"))


def links_between_groups(prefix: DataFrame, links: DataFrame, sets: DataFrame,
                         threshold: float) -> DataFrame:
    """Links (a, b) between sets of different components of ``links``.

    Only sets that share one of their first hashes (``prefix``) with another
    component are looked at, now with all their hashes.
    """
    found = connected_components(links, "a", "b")
    grouped = prefix.join(found, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "token", F.coalesce("component", "set_id").alias("grp"))
    meeting = (grouped.groupBy("token").agg(F.min("grp").alias("low"), F.max("grp").alias("high"))
               .where("low < high").select("token"))
    candidates = stored(grouped.join(meeting, "token").select("set_id", "grp").distinct(), "open-sets")
    hashes = (sets.join(small_side(candidates, MAX_BROADCAST_ROWS), "set_id")
              .select("set_id", "grp", F.size("hashes").alias("n"), F.explode("hashes").alias("token")))

    # The matrix: which groups' unions hold a hash. Hashes of a single group cannot link.
    matrix = hashes.select("token", "grp").distinct()
    several = matrix.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1")
    sure = F.ceil(F.lit(round(100 * threshold)) * F.col("n") / 100)
    # Each hash turns one of 512 bits over. Sets differ in at least as many hashes as bits.
    parity = F.array(*[F.bit_xor(F.when(F.pmod("token", F.lit(8)) == k, F.expr(
        "shiftleft(1L, cast(pmod(shiftright(token, 3), 64) as int))")).otherwise(0)) for k in range(8)])
    queries = stored(
        hashes.join(several, "token").groupBy("set_id", "grp", "n")
        .agg(F.sort_array(F.collect_list(F.struct("groups", "token"))).alias("tokens"), parity.alias("parity"))
        .where(F.size("tokens") >= sure), "group-queries")
    first = stored(queries.select("set_id", "grp", "n", "parity", F.size("tokens").alias("size"), F.posexplode(
        F.slice("tokens", 1, (F.size("tokens") - sure + 1).cast("int"))).alias("at", "t"))
        .select("set_id", "grp", "n", "parity", "size", "t.token", (F.col("size") - F.col("at")).alias("rest")),
        "group-first-hashes")

    def enough(shared: F.Column, n: F.Column, m: F.Column) -> F.Column:
        """Whether sets of n and m hashes that share so many can be similar."""
        return (100 + round(100 * threshold)) * shared >= round(100 * threshold) * (n + m)

    def similar(m: str, left: str, bits: str, held: str) -> F.Column:
        """Whether the set can be similar to one with m hashes: where they first share a hash,
        enough are left in both, and they don't differ in too many bits."""
        differing = sum((F.bit_count(F.col("parity")[k].bitwiseXOR(F.col(bits)[k])) for k in range(8)),
                        F.col("n") - F.col("size") + F.col(m) - F.col(held))
        return enough(F.least("rest", left), F.col("n"), F.col(m)) & (
            F.col(bits).isNull() | enough((F.col("n") + F.col(m) - differing) / 2, F.col("n"), F.col(m)))

    # The union of each group's first hashes, with bounds that hold for all its sets.
    alone = F.min("set_id") == F.max("set_id")
    groups = first.groupBy("token", F.col("grp").alias("other")).agg(
        F.min("n").alias("m"), F.max("rest").alias("left"),
        F.when(alone, F.first("parity")).alias("bits"), F.first("size").alias("held"),
        F.when(alone, F.min("set_id")).alias("only"))
    # Where one set of the group has the hash, the pair is known; else the group is opened.
    qualified = stored(
        first.join(groups, "token").where((F.col("grp") < F.col("other"))
                                          & similar("m", "left", "bits", "held"))
        .select("set_id", "other", "only").distinct(), "qualified-groups")
    larger = stored(qualified.where("only is null").select("set_id", "other"), "opened-groups")
    member = first.select(
        "token", F.col("grp").alias("other"), F.col("set_id").alias("b"), F.col("n").alias("m"),
        F.col("rest").alias("left"), F.col("parity").alias("bits"), F.col("size").alias("held"))
    opened = stored(
        first.join(small_side(larger, MAX_BROADCAST_ROWS), "set_id").join(member, ["token", "other"])
        .where(similar("m", "left", "bits", "held"))
        .select(F.col("set_id").alias("a"), "b")
        .union(qualified.where("only is not null").select("set_id", "only")).distinct(), "opened-pairs")
    return verified(opened, sets, threshold)


def similar_texts(documents: DataFrame, text: str = "text", key: str = "doc_id", run: int = 5,
                  threshold: float = 0.8) -> DataFrame:
    """One row per document: key, n_shingles (set size), component_id (smallest key linked to it)."""
    rows = stored(text_sets(documents, text, key, run, threshold).withColumn(
        "set_id", F.when(F.col("key").isNotNull(), F.col("set_id"))), "text-sets")
    members = rows.select("key", "n", "set_id")
    one = (rows.where("set_id is not null").groupBy("set_id")
           .agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("sketches").alias("sketches")))
    sketch = one.select("set_id", "n", F.explode("sketches").alias("s")).select(
        "set_id", "n", "s.size", "s.sure", F.explode("s.hashes").alias("token"))
    frequent = stored(sketch.groupBy("token").agg(F.count("*").alias("df")).where("df > 1"),
                      "frequent-hashes")
    # Hashes shared with another set, rarest first; unique ones come before all of them.
    shared = stored(
        join_groups(sketch, frequent, ["token"], "df", "set_id").groupBy("set_id", "n", "size", "sure")
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("tokens")), "shared-hashes")
    first = F.slice("tokens", 1, F.greatest(F.size("tokens") - F.col("sure") + 1, F.lit(0)))
    weight = F.aggregate("tokens", F.lit(0.0), lambda x, t: x + t["df"]) / F.col("size")
    prefix = stored(
        shared.select("set_id", weight.alias("weight"), F.explode(first).alias("t"))
        .select("set_id", "weight", "t.token"), "first-hashes")

    # The set that most first hashes point to. A hash points to its most central
    # set, whose hashes are the most frequent: of a group of edited copies, the original.
    # Sets that only lead have no b here, but can be similar to any set they share a hash with.
    leaders = (prefix.groupBy("token")
               .agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("leader"),
                    (F.min("set_id") < F.max("set_id")).alias("several"))
               .where("several").select("token", "leader"))
    other = F.col("set_id") != F.col("leader")
    meeting = stored(
        prefix.join(leaders, "token").groupBy("set_id", "leader")
        .agg(F.count("*").alias("hits")).groupBy(F.col("set_id").alias("a"))
        .agg(F.max_by("leader", F.when(other, F.struct("hits", "leader"))).alias("b")), "first-pairs")
    pairs = meeting.where("b is not null")
    wanted = stored(
        meeting.join(one.select("set_id", "key"), F.col("a") == F.col("set_id")).select("set_id", "key"),
        "compared-sets")
    sets = stored(whole_sets(documents, wanted, text, key, run), "whole-sets")
    links = stored(verified(pairs, sets, threshold), "links")
    links = links.union(links_between_groups(prefix, links, sets, threshold))

    component = connected_components(links, "a", "b")
    named = (members.join(component, F.col("set_id") == F.col("node"), "left")
             .select("key", "n", F.coalesce("component", "set_id").alias("component")))
    # A component of one row is named by it already. The others' names are few beside the rows.
    names = stored(named.where("component is not null").groupBy("component")
                   .agg(F.min("key").alias("name"), F.count("*").alias("rows")).where("rows > 1")
                   .select("component", "name"), "component-names")
    return named.join(small_side(names, MAX_BROADCAST_ROWS), "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.coalesce("name", "key").alias("component_id"))


def one_of_each(documents: DataFrame, text: str = "text", key: str = "doc_id",
                **options: object) -> DataFrame:
    """The documents without those that are linked to one with a smaller id.

    Rows are judged one by one, also where ids are null or repeated. Null ids
    come last. Rows with equal id and text are one.
    """
    row = F.struct(F.col(key).isNull().alias("unknown"), F.col(key).alias("id"),
                   F.xxhash64(F.col(text)).alias("text"))
    rows = documents.select(row.alias("row"), F.col(text).alias("text"))
    later = similar_texts(rows, "text", "row", **options).where(
        F.col("row") != F.col("component_id")).select(F.col("row").alias("later"))
    return documents.join(later, row == F.col("later"), "left_anti").dropDuplicates([key, text])
