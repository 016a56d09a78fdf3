"""Prefix tree, repair and mixture against plain versions, on rows made up for the tests."""

import collections
import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from lectern.llm.conversation_repair import cheapest_edits, repair_conversations
from lectern.llm.digests import joined_sha256
from lectern.llm.mixing import apportioned, mix_sources
from lectern.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string, place string, size string"


def frame(spark, rows):
    """Turns with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], TURNS)


def plain_tree(conversations):
    nodes = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    children = collections.Counter(path[:-1] for path in nodes if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, members in nodes.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(members) - 1) * len(path[-1][1]) if path else 0
    return {(min(m), len(p), min(nodes[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p])
            for p, m in nodes.items()}


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_prefix_tree_equals_a_walk_over_all_prefixes(spark, block_turns):
    rnd = random.Random(block_turns)
    conversations = {0: [], 7: [], 8: [("user", "")]}
    for c in range(10, 90):
        shared = conversations[rnd.choice(list(conversations))]
        turns = shared[:rnd.randint(0, len(shared))]
        conversations[c] = turns + [(rnd.choice("ua"), rnd.choice(["", "é", "hey", "hello " * 9]))
                                    for _ in range(rnd.choice([0, 0, 1, 2, 9]))]
    rows = [(c, None if k == 0 else k, r or None, t or None) for c, turns in conversations.items()
            for k, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    tree = prefix_tree(frame(spark, rows + [(None, 1, "user", "no conversation")]),
                       spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long"), block_turns)
    found = [tuple(r)[:7] for r in tree.nodes.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(conversations)
    assert {(r.conv_id, r.depth) for r in tree.members.collect()} == {(c, len(t)) for c, t in conversations.items()}


def test_prefix_tree_of_nothing(spark):
    tree = prefix_tree(frame(spark, []))
    assert not tree.nodes.collect() and not tree.members.collect()
    idle = prefix_tree(frame(spark, []), spark.createDataFrame([(4,), (4,), (5,)], "conv_id long"))
    assert [tuple(r)[:7] for r in idle.nodes.collect()] == [(4, 0, None, 2, 0, 1, 0)]


AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_edits(symbols):
    """The cheapest edits by a search over the turns, one after the other."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, k, last = heapq.heappop(heap)
        if k == len(symbols) and last in ("", "a"):
            return cost, edits
        if (k, last) in seen:
            continue
        seen.add((k, last))
        for role in "ua":
            if (last, role) in AFTER:
                heapq.heappush(heap, (cost + 5, edits + "I", k, role))
        if k < len(symbols):
            heapq.heappush(heap, (cost + 2, edits + "D", k + 1, last))
            for role in "sua" if symbols[k] != "-" else "":
                if (last, role) in AFTER:
                    kept, broken = symbols[k].lower() == role, 5 * symbols[k].isupper()
                    if kept or role != "s":
                        heapq.heappush(heap, (cost + broken + (not kept), edits + "RK"[kept], k + 1, role))


def test_cheapest_edits_equal_a_search():
    rnd = random.Random(1)
    cases = ["", *"suaoSUAO-"] + ["".join(rnd.choices("suaoSUAO-uaua", k=rnd.randint(2, 14))) for _ in range(600)]
    for symbols in cases:
        cost, edits, roles = cheapest_edits(symbols)
        assert (cost, edits) == plain_edits(symbols), symbols
        assert len(roles) == len(edits)
    assert cheapest_edits("ua" * 3000)[:2] == (0, "K" * 6000)


def test_repair_of_made_up_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "Oh. "),  # repeated, wrong role, two numbers missing
            (3, None, None, None), (3, None, "user", "\t"),
            (4, 1, "user", "One?"), (4, 2, "assistant", "no end"), (4, 3, "tool", "é" * 50_000 + "."),
            (None, 1, "user", "left out.")]
    repair = repair_conversations(frame(spark, rows), spark.createDataFrame([(1,), (9,), (None,)], "conv_id long"))
    assert [tuple(r) for r in repair.summary.orderBy("conv_id").collect()] == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 2, 0, 1, 0, 2, 3, "KDR"), (3, 0, 2, 0, 0, 1, 4, "DD"),
        (4, 0, 0, 0, 1, 1, 3, "KDR"), (9, 0, 0, 0, 0, 0, 0, "")]
    turns = repair.turns.where("conv_id in (2, 4)").orderBy("conv_id", "place", "step")
    assert [(r.conv_id, r.role, r.text[:4], r.edit) for r in turns.collect()] == [
        (2, "user", "Hi.", "K"), (2, "assistant", "Oh. ", "R"), (4, "user", "One?", "K"),
        (4, "assistant", "éééé", "R")]
    assert not repair_conversations(frame(spark, [])).summary.collect()


def test_digests_of_groups(spark):
    rows = spark.createDataFrame([(k % 3, k, str(k) if k else None) for k in range(50)], "g long, k long, t string")
    found = {r.g: r.sha256 for r in joined_sha256(rows, ["g"], ["k"], F.col("t"), ",").collect()}
    assert found == {g: hashlib.sha256(",".join(str(k) if k else "" for k in range(g, 50, 3)).encode()).hexdigest()
                     for g in range(3)}
    assert not joined_sha256(rows.limit(0), ["g"], ["k"], F.col("t"), ",").collect()


def test_blocks_go_to_the_highest_quotients(spark):
    rnd = random.Random(2)
    targets = {f"s{k:02}": rnd.choice([0.0, 3.0, 40.0, 40.0, 1000.0, 5555.5]) for k in range(30)} | {None: 70.0}
    table = spark.createDataFrame(list(targets.items()), "source string, target double")
    for block_words in (7, 100, 5000):
        won = dict.fromkeys(targets, 0)
        for _ in range(round(sum(targets.values()) / block_words)):
            best = min(won, key=lambda s: (-targets[s] / (2 * won[s] + 1), s is None, s or ""))
            won[best] += 1
        assert {r.source: r.n_blocks for r in apportioned(table, block_words).collect()} == won


def test_mixture_meets_its_targets(spark):
    rnd = random.Random(3)
    rows = [(k, "big" if k % 2 else rnd.choice(["a", "b", "é", None]), " a\n" * rnd.choice([0, 1, 30, 200]), "x")
            for k in range(3000)]
    rows += [(9001, "long", "w " * 100_000, "x"), (9002, "empty", None, "x"), (None, "a", "one two", "x")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    mixture = mix_sources(documents, [5, 2, 1], share=1.5)
    taken = [tuple(r) for r in mixture.collect()]
    assert sorted(taken, key=str) == sorted(map(tuple, mix_sources(documents, [5, 2, 1], share=1.5).collect()), key=str)
    assert len(taken) == len(rows)
    by_source = collections.defaultdict(int)
    for _, size, source_size, target, words, passes, start, part in taken:
        assert 0 <= words == passes * size + part <= 2 * size
        assert start is None or 0 <= start <= start + part <= size
        by_source[source_size, target] += words
    assert all(abs(words - target) <= 0.01 * target + 32 for (_, target), words in by_source.items())
    total = sum(size for _, size, *_ in taken)
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * total)
    assert not mix_sources(documents.limit(0), [1]).collect()
