"""Nearest vectors by cosine, found in forests of hash prefixes.

A tree orders vectors by a long string of bits, each the side of a random plane
that the vector lies on; near vectors agree in long prefixes. A tree is kept as
a sorted array. A query descends to its longest match in every tree and then
ascends in all trees at once, to shorter and shorter prefixes, until the
vectors that share the prefix in some tree are enough candidates. These are
compared exactly, in double precision.

The rows are dealt into shards of about ``shard_rows``, each with its own
forest, and the queries into blocks, so a task holds one shard and one block
however large the table is. Every query visits every shard. The best of each
shard are merged.

Vectors that are null, zero, or hold null or non-finite components take no part;
vectors of different lengths are never compared. Equal vectors have equal
hashes, so any number of them is found together, and ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


class PrefixForest:
    """Sorted arrays of the vectors' hash strings, one per tree."""

    def __init__(self, vectors: np.ndarray, trees: int) -> None:
        self.trees = trees
        planes = np.random.default_rng(7).standard_normal((trees, BITS, vectors.shape[1]))
        self.planes = planes.astype(np.float32)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash strings of vectors by tree, the first bit as the highest."""
        vectors = vectors.astype(np.float32)
        weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.array([((vectors @ p.T) > 0) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """For each query the vectors at the longest prefix that gives ``least`` of them."""
        strings = self.strings(queries)
        count = self.sorted.shape[1]
        out: list[np.ndarray | None] = [None] * len(queries)
        open_queries = np.arange(len(queries))
        for depth in range(BITS, -1, -1):
            rest = np.uint64(BITS - depth)
            low = (strings[:, open_queries] >> rest) << rest
            high = low + (np.uint64(1) << rest)
            first = np.array([np.searchsorted(s, x) for s, x in zip(self.sorted, low, strict=True)])
            last = np.array([np.searchsorted(s, x) for s, x in zip(self.sorted, high, strict=True)])
            still = []
            for k, q in enumerate(open_queries):
                if depth and (last[:, k] - first[:, k]).sum() < least:
                    still.append(q)
                    continue
                seen = np.zeros(count, dtype=bool)
                for t in range(self.trees):
                    seen[self.order[t, first[t, k]:last[t, k]]] = True
                found = np.flatnonzero(seen)
                if depth and len(found) < min(least, count):
                    still.append(q)
                else:
                    out[q] = found
            open_queries = np.array(still, dtype=np.int64)
            if not len(open_queries):
                break
        return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
                    vector: str = "embedding", trees: int = 48, share: float = 0.4,
                    fewest: int = 2000, shard_rows: int = 16_384, block_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``, other than its own key.

    Returns query_id, rank (from 1), key, score (cosine). At least ``share`` of
    each shard, and at least ``fewest`` vectors, are compared with a query; more
    trees and a larger share raise the recall.
    """
    def prepared(df: DataFrame, parts: int, part: str, copies: int, copy: str) -> DataFrame:
        own = df.select(F.col(key).cast("long").alias("id"),
                        F.col(vector).cast("array<double>").alias("vector"))
        return (own.where(usable(F.col("vector")) & F.col("id").isNotNull())
                .withColumn("size", F.size("vector"))
                .withColumn(part, F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
                .withColumn(copy, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))))

    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        ids, wanted = own["id"].to_numpy(), asked["id"].to_numpy()
        query_ids, found_ids, scores = [], [], []
        if len(ids) and len(wanted):
            points, targets = unit(_matrix(own["vector"])), unit(_matrix(asked["vector"]))
            forest = PrefixForest(points, trees)
            least = max(int(share * len(ids)), fewest)
            for query, target, found in zip(wanted, targets, forest.candidates(targets, least),
                                            strict=True):
                found = found[ids[found] != query]
                score = (points[found] * target).sum(1)
                best = np.lexsort((ids[found], -score))[:k]
                query_ids.append(np.full(len(best), query))
                found_ids.append(ids[found[best]])
                scores.append(score[best])
        joined = [np.concatenate([np.empty(0, dtype=t), *x]) for t, x in
                  ((np.int64, query_ids), (np.int64, found_ids), (np.float64, scores))]
        return pa.table(joined, names=["query_id", "found", "score"])

    group = ["size", "shard", "block"]
    best = (prepared(vectors, shards, "shard", blocks, "block").groupBy(*group)
            .cogroup(prepared(queries, blocks, "block", shards, "shard").groupBy(*group))
            .applyInArrow(search, "query_id long, found long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(key), "score"))
