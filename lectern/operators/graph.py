"""Iterative graph jobs: connected components and PageRank.

Each iteration is a join plus a partial aggregate. The driver only loops over
iterations and reads one number per iteration (how many labels changed, the
largest relative rank change); no graph data comes back to it. Lineage is cut
with reliable checkpoints in the shared checkpoint folder, so a lost executor
recomputes at most the iterations since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import checkpoint_root, stored


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph: (node, component), with the
    smallest node of the component as its name, for every node of an edge
    between two different nodes.

    Two steps alternate until the edges stay the same. The first links every
    larger neighbour of a node to the smallest node around it, the second does
    so for the node and its smaller neighbours. Both keep the components, and
    distances shrink fast, so that a long chain takes a number of rounds that
    grows with the logarithm of its length. At the end every node has one edge,
    to its component's smallest."""
    a, b = F.col(left), F.col(right)
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links = stored(links.distinct(), "links")
    before = None
    while True:
        around = links.union(links.select("other", "node"))
        least = around.groupBy("node").agg(F.min("other").alias("least"))
        large = (around.where("other > node").join(least, "node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
                 .distinct())
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = (large.join(least, "node").where("other != least")
                 .select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .union(least).distinct())
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("other").alias("component")).union(
                links.select("other", "other").distinct())
        before = now


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of the ``right`` nodes of a bipartite graph whose
    edges are (left, right) pairs, e.g. courses linked through shared users.
    Returns (right, group_id) with group_id the smallest right id of its
    component. The neighbours of a left node are linked through their smallest."""
    pairs = stored(edges.select(left, right).dropna().distinct(), "bipartite-edges")
    first = pairs.groupBy(left).agg(F.min(right).alias("_first"))
    found = connected_components(pairs.join(first, left), right, "_first")
    return (pairs.select(right).distinct().join(found, F.col(right) == F.col("node"), "left")
            .select(right, F.coalesce("component", right).alias("group_id")))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             max_iterations: int = 300, checkpoint_every: int = 10) -> DataFrame:
    """PageRank over weighted edges (src, dst, weight). Nodes are every src
    and dst. rank(v) = (1-d)/N + d * (sum over in-edges of rank(u) * w/out(u)
    + dangling rank / N); ranks sum to 1. Iterates until the largest relative
    change of any node is below ``tolerance`` (the distance to the fixed point
    is then within about tolerance * d / (1 - d)).

    Each node also gets a self row in the edge table, so one join of the
    edges with the current ranks and one grouped aggregate give every node
    its inflow and its previous value together; the current ranks appear
    once per iteration, the plan grows linearly, and the partial ranks are
    kept in memory between checkpoints. Rank mass that dangling nodes would
    spread evenly equals 1 - S for S the sum of the partial ranks, so it is
    added as the scalar (1 - S) / N. The driver reads S and the largest
    change (one small job per iteration)."""
    spark = edges.sparkSession
    e = edges.select("src", "dst", F.col("weight").cast("double").alias("weight"))
    out_w = e.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = _cut(e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, rank double")
    flows = e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                          F.lit(None).cast("double").alias("p"))
    table = _cut(flows.unionByName(selves)).persist()
    base = (1 - damping) / n
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"), F.lit(None).cast("double").alias("_last"))
    held = None
    for i in range(max_iterations):
        joined = table.join(ranks.select(F.col("node").alias("src"), "rank", "_last"), "src")
        partial = joined.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(base) + F.lit(damping) * F.coalesce(
                F.sum(F.when(F.col("p").isNotNull(), F.col("rank") * F.col("p"))), F.lit(0.0)))
            .alias("_partial"),
            F.max(F.when(F.col("p").isNull(), F.col("_last"))).alias("_last"))
        partial = _cut(partial) if (i + 1) % checkpoint_every == 0 else partial.persist()
        stats = partial.agg(
            F.sum("_partial").alias("s"),
            F.max(F.abs(F.col("_partial") - F.col("_last")) / F.col("_partial")).alias("delta")).first()
        if held is not None:
            held.unpersist()
        held = partial
        spread = (1.0 - stats["s"]) / n
        ranks = partial.select("node", (F.col("_partial") + F.lit(spread)).alias("rank"),
                               F.col("_partial").alias("_last"))
        if stats["delta"] is not None and stats["delta"] < tolerance:
            table.unpersist()
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']:.1g} after {max_iterations} rounds")
