"""The prefix tree of conversations: which opening turns are shared, and by how many.

A prefix is known by two 64-bit codes, each the exclusive or of hashes of its
turns and their places. Codes of prefixes can therefore be put together from
those of blocks of turns.

Conversations are first grouped by whole blocks: those that share a prefix up to
the start of a block are compared by their code at its end. Where all agree, one
of them stands for the others and its turns get the counts of the group. Only
where they part are the single turns of all of them grouped.

Each node is named by its smallest conversation. A conversation names an
unbroken run of nodes at the end of its own path, so the turns before that run
are those that a cache of prefixes saves. Sums over subtrees then need no walk
through the tree: they are sums over a node's conversations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.tables import join_groups
from lectern.session import stored

NODE = ["depth", "key_a", "key_b"]
START = ["block", "start_a", "start_b"]


class PrefixTree(NamedTuple):
    """``nodes`` has a row for each prefix, ``members`` the node where each conversation ends."""

    nodes: DataFrame
    members: DataFrame


def _steps(turns: DataFrame, block_turns: int) -> DataFrame:
    """Each turn with its place, the codes of the prefix it ends, and those around its block."""
    text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(*text).alias("a"), F.xxhash64(F.lit(1), *reversed(text)).alias("b"),
        F.length(text[1]).cast("long").alias("size"))
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = (rows.withColumn("depth", F.row_number().over(in_order).cast("long"))
              .withColumn("n_turns", F.count("*").over(conversation))
              .withColumn("block", F.expr(f"(depth - 1) div {block_turns}"))
              .withColumn("a", F.xxhash64("depth", "a", "b")).withColumn("b", F.xxhash64("b", "depth", "a")))
    by_depth = conversation.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    block = Window.partitionBy("conv_id", "block")
    so_far = block.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    out = placed.withColumn("size_before", F.sum("size").over(by_depth) - F.col("size"))
    for c in "ab":
        out = (out.withColumn(f"key_{c}", F.bit_xor(c).over(by_depth))
               .withColumn(f"parent_{c}", F.col(f"key_{c}").bitwiseXOR(F.col(c)))
               .withColumn(f"start_{c}", F.col(f"key_{c}").bitwiseXOR(F.bit_xor(c).over(so_far)))
               .withColumn(f"end_{c}", F.col(f"start_{c}").bitwiseXOR(F.bit_xor(c).over(block))))
    return out.withColumn("closes", (F.col("depth") == F.col("n_turns")) | (F.col("depth") % block_turns == 0)) \
        .drop("turn", "a", "b")


def _by_node(steps: DataFrame, measures: dict[str, tuple], *picked: Column) -> DataFrame:
    """Measures of all conversations of each node: blocks first, turns only where blocks differ.

    ``measures`` maps a name to an aggregate function and a column that has one
    value for each conversation. ``picked`` are further aggregates, which see at
    least the smallest conversation of each node.
    """
    alike = (F.min("end_a") == F.max("end_a")) & (F.min("end_b") == F.max("end_b"))
    groups = stored(steps.where("closes").groupBy(*START).agg(
        alike.alias("alike"), F.min("conv_id").alias("smallest"), F.count("*").alias("group_rows"),
        *[function(column).alias(f"group_{name}") for name, (function, column) in measures.items()]),
        "conversation-blocks")
    seen = join_groups(steps, groups, START, "group_rows", "conv_id")  # all conversations have the first start
    seen = seen.where(~F.col("alike") | (F.col("conv_id") == F.col("smallest")))
    return seen.groupBy(*NODE).agg(
        *[function(F.when(F.col("alike"), F.col(f"group_{name}")).otherwise(column)).alias(name)
          for name, (function, column) in measures.items()], *picked)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4) -> PrefixTree:
    """The tree of all prefixes of conversations.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``, null
    first, those with equal numbers in any fixed order. Null role or text is
    empty; turns without conv_id are left out. ``conversations`` may list the
    conv_id of conversations without turns, which end at the root.

    Nodes: conv_id (the smallest with this prefix), depth (turns), parent_conv_id,
    n_convs, n_children, n_leaves (nodes without children in the subtree, itself
    included), saved_tokens (characters of text that the subtree's conversations
    have in common with a smaller one), key_a and key_b (the prefix's codes).
    Members: conv_id, depth, key_a and key_b. Without conversations both are empty.
    """
    steps = stored(_steps(turns, block_turns), "conversation-steps")

    # What each conversation names: a run of nodes from some depth to its end, or none.
    named = _by_node(steps, {"longest": (F.max, F.col("n_turns"))}, F.min("conv_id").alias("conv_id"),
                     F.min("size_before").alias("size_before"))
    named = named.groupBy("conv_id").agg(
        F.min("depth").alias("named_from"), F.min("size_before").alias("named_size"),
        F.max((F.col("longest") == F.col("depth")).cast("long")).alias("is_leaf"))
    ends = steps.where("depth = n_turns").select(
        "conv_id", *NODE, (F.col("size_before") + F.col("size")).alias("whole_size"))
    members = ends
    if conversations is not None:
        nothing = F.lit(0).cast("long")
        idle = conversations.where("conv_id is not null").select("conv_id").distinct().join(ends, "conv_id", "anti")
        members = ends.unionByName(idle.select("conv_id", *[nothing.alias(c) for c in [*NODE, "whole_size"]]))
    members = stored(members.join(named, "conv_id", "left").select(
        "conv_id", *NODE, F.coalesce("is_leaf", F.lit(0)).alias("is_leaf"),
        F.coalesce("named_from", F.col("depth") + 1).alias("named_from"),
        F.coalesce("named_size", "whole_size").alias("shared_size")), "conversation-ends")

    own = members.select("conv_id", "is_leaf", "named_from", "shared_size")
    measures = {"n_convs": (F.sum, F.lit(1)), "n_leaves": (F.sum, F.col("is_leaf")),
                "all_shared": (F.sum, F.col("shared_size"))}
    smallest = F.min(F.struct("conv_id", "n_turns", "named_from", "shared_size", "size_before",
                              "parent_a", "parent_b")).alias("smallest")
    nodes = _by_node(steps.join(own, "conv_id"), measures, smallest).select(*NODE, *measures, "smallest.*")
    nodes = stored(nodes.select(
        *NODE, "conv_id", "n_convs", "n_leaves", "parent_a", "parent_b",
        (F.col("all_shared") - F.col("shared_size") - (F.col("n_convs") - 1) * F.col("size_before"))
        .alias("saved_tokens"),
        (F.col("n_turns") > F.col("depth")).cast("long").alias("goes_on"),
        (F.col("depth") == F.col("named_from")).alias("branches")), "conversation-nodes")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                       F.greatest(F.sum("is_leaf"), F.lit(1)).alias("n_leaves"),
                       F.sum("shared_size").alias("saved_tokens")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select("*", *[zero.alias(c) for c in [*NODE, "goes_on"]],
                       F.lit(None).cast("long").alias("parent_conv_id"))

    # A node's parent has the same name, but for the first node that a conversation names.
    upper = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")]
    branches = nodes.where("branches")
    counts = branches.groupBy(*upper).agg(F.count("*").alias("n_branches"))
    names = nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id")).unionByName(
        root.select(*NODE, F.col("conv_id").alias("parent_conv_id")))
    parents = branches.select(*upper, "conv_id").join(names, NODE).select("conv_id", "parent_conv_id")
    named_nodes = nodes.join(parents, "conv_id", "left").withColumn(
        "parent_conv_id", F.when(F.col("branches"), F.col("parent_conv_id")).otherwise(F.col("conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_leaves", "saved_tokens", "goes_on",
               "key_a", "key_b"]
    tree = named_nodes.select(*columns).unionByName(root.select(*columns)).join(counts, NODE, "left")
    n_children = F.col("goes_on") + F.coalesce("n_branches", F.lit(0))
    return PrefixTree(
        tree.select("conv_id", "depth", "parent_conv_id", "n_convs", n_children.alias("n_children"),
                    "n_leaves", "saved_tokens", "key_a", "key_b"),
        members.select("conv_id", *NODE))
