"""Operators that split hot keys or iterate, against brute-force versions on
small inputs built here (including hot keys, ties and nulls)."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from lectern.operators.graph import bipartite_components, pagerank
from lectern.operators.keyed import global_position, salted_key_counts
from lectern.operators.sequences import sessions, transitions
from lectern.operators.sketches import heavy_hitters


def made_up_plays(n=3000, seed=3):
    # made-up plays: user 1 is hot (a third of rows), times spread over a few days
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 5)
    rows = []
    for _ in range(n):
        user = 1 if rnd.random() < 0.34 else rnd.randint(2, 40)
        t = base + dt.timedelta(minutes=rnd.choice([rnd.randint(0, 6000), rnd.randint(0, 200)]))
        rows.append((user, rnd.randint(0, 30), t))
    rows += rows[:20]  # repeated rows
    return rows


def test_salted_counts_equal_plain_counts(spark):
    rows = [(0 if i % 3 == 0 else i % 17, None if i % 11 == 0 else i % 23) for i in range(2000)]
    rows += [(None, 1), (None, None)]
    df = spark.createDataFrame(rows, "chapter_id bigint, user_id bigint")
    plain = {(r.chapter_id): (r.p, r.u) for r in df.groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("p"), F.count_distinct("user_id").alias("u")).collect()}
    for buckets in (1, 7, 32):
        salted = {r.chapter_id: (r.rows, r.distinct)
                  for r in salted_key_counts(df, "chapter_id", buckets, "user_id").collect()}
        assert salted == plain


def test_sessions_match_brute_force(spark):
    rows = made_up_plays()
    df = spark.createDataFrame(rows, "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz")
    got = sorted((r.user_id, r.session_start, r.session_end, r.plays, r.chapters)
                 for r in sessions(df).collect())
    by_user = {}
    for u, c, t in rows:
        by_user.setdefault(u, []).append((t, c))
    want = []
    for u, plays in by_user.items():
        plays.sort()
        cur = []
        for t, c in plays:
            if cur and t > cur[-1][0] + dt.timedelta(minutes=30):
                want.append((u, cur[0][0], cur[-1][0], len(cur), len({x[1] for x in cur})))
                cur = []
            cur.append((t, c))
        want.append((u, cur[0][0], cur[-1][0], len(cur), len({x[1] for x in cur})))
    assert got == sorted(want)


def test_transitions_match_brute_force(spark):
    rows = made_up_plays(800, 5)
    df = spark.createDataFrame(rows, "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz")
    got = {(r.src, r.dst): r.weight for r in transitions(df).collect()}
    want = {}
    by_user = {}
    for u, c, t in rows:
        by_user.setdefault(u, []).append((t, c))
    for plays in by_user.values():
        plays.sort()
        for (_, a), (_, b) in zip(plays, plays[1:]):
            if a != b:
                want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (3, 4, 2), (4, 5, 1), (1, 5, 1), (6, 1, 1)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    got = {r.node: r.rank for r in pagerank(df, tolerance=1e-9).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) / r[idx[v]] < 1e-6


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randint(0, 60), rnd.randint(0, 90)) for _ in range(70)] + [(999, c) for c in (5, 50, 85)]
    df = spark.createDataFrame(pairs, "user_id bigint, course_id bigint")
    got = {r.course_id: r.group_id for r in bipartite_components(df, "user_id", "course_id").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_user = {}
    for u, c in pairs:
        by_user.setdefault(u, []).append(c)
    for cs in by_user.values():
        for c in cs:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    courses = {c for _, c in pairs}
    want = {}
    for c in courses:
        root = find(c)
        want[c] = min(x for x in courses if find(x) == root)
    assert got == want


def test_a_long_chain_is_one_component(spark):
    order = random.Random(5).sample(range(500), 500)
    chain = [(user, course) for user, pair in enumerate(zip(order, order[1:])) for course in pair]
    df = spark.createDataFrame([*chain, (1000, 600)], "user_id bigint, course_id bigint")
    got = {r.course_id: r.group_id for r in bipartite_components(df, "user_id", "course_id").collect()}
    assert got == {**dict.fromkeys(range(500), 0), 600: 600}


def test_global_position_is_a_dense_order(spark):
    rnd = random.Random(2)
    rows = [(f"w{rnd.randint(0, 400)}", rnd.randint(1, 9)) for _ in range(1500)]
    df = spark.createDataFrame(rows, "word string, n bigint").distinct().repartition(5)
    got = [(r.position, r.word, r.n) for r in
           global_position(df, [F.desc("n"), F.asc("word")], "position").orderBy("position").collect()]
    want = sorted(set(rows), key=lambda x: (-x[1], x[0]))
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(want)]


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(4)
    # made-up corpus: a few frequent words and a long tail
    words = ["alpha"] * 900 + ["beta"] * 300 + ["gamma"] * 120 + ["delta"] * 40
    words += [f"tail{rnd.randint(0, 5000)}" for _ in range(8000)]
    rnd.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    got = {r.word: r.approx_occurrences for r in heavy_hitters(df).collect()}
    total = len(words)
    true = {w: words.count(w) for w in set(words)}
    for w, c in true.items():
        if c >= 0.01 * total:
            assert w in got
        if c < 0.005 * total:
            assert w not in got
    for w, est in got.items():
        assert 0 <= est - true[w] <= 0.001 * total


def test_pairs_within_groups_makes_each_pair_once(spark):
    from lectern.operators.keyed import pairs_within_groups
    rnd = random.Random(8)
    rows = {(g, rnd.randint(0, 300)) for g in range(6) for _ in range(rnd.choice([1, 5, 40, 400]))}
    rows |= {(99, i) for i in range(700)}  # one very large group
    df = spark.createDataFrame(sorted(rows), "g bigint, item bigint")
    got = sorted((r.g, r.item_a, r.item_b) for r in pairs_within_groups(df, "g", "item", chunk=64).collect())
    by_group = {}
    for g, i in rows:
        by_group.setdefault(g, []).append(i)
    want = sorted((g, a, b) for g, items in by_group.items() for a in items for b in items if a < b)
    assert got == want


def test_pair_sums_match_brute_force(spark):
    from lectern.operators.pairs import pair_sums
    rnd = random.Random(9)
    rows = {(g, rnd.randint(-450, 450)): rnd.randint(1, 5)
            for g in range(200) for _ in range(rnd.choice([1, 2, 9, 60]))}
    rows |= {(g, i): 2 for g in (998, 999) for i in range(700)}  # two groups with most items
    df = spark.createDataFrame([(g, i, n) for (g, i), n in rows.items()] + [(None, 1, 1), (None, 2, 1), (5, None, 1)],
                               "g bigint, item bigint, n bigint")
    by_group, groups, products = {}, Counter(), Counter()
    for (g, i), n in sorted(rows.items()):
        by_group.setdefault(g, []).append((i, n))
    for items in by_group.values():
        for (a, n), (b, m) in combinations(items, 2):
            groups[a, b] += 1
            products[a, b] += n * m
    for weight, want in ((None, groups), ("n", products)):
        got = pair_sums(df, "g", "item", weight).toArrow().to_pydict()
        assert len(got["total"]) == len(want)
        assert dict(zip(zip(got["item_a"], got["item_b"]), got["total"])) == want


def test_courses_with_common_viewers_are_counted_without_a_shuffle_of_pairs(spark, workdir):
    """Forty viewers who each played all of 400 courses make 3.2 million pairs, of which 79,800 differ."""
    from lectern.plans.engagement import co_viewed_courses
    spark.range(400).selectExpr("id AS chapter_id", "id AS course_id").write.parquet(f"{workdir}/chapters.parquet")
    (spark.range(40 * 400).selectExpr("id div 400 AS user_id", "id % 400 AS chapter_id",
                                      "timestamp_ntz'2026-01-05 00:00:00' AS viewed_at",
                                      "timestamp_ntz'2026-01-05 00:00:00' AS ingested_at")
     .write.parquet(f"{workdir}/chapter_views.parquet"))
    pairs = co_viewed_courses(spark, workdir)
    assert pairs.where("shared_viewers = 40 AND course_a < course_b").count() == pairs.count() == 400 * 399 // 2
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cell" in plan and "hashpartitioning(course_id_a" not in plan


def test_previous_and_next_in_order_match_brute_force(spark):
    from lectern.operators.sequences import next_in_order, previous_in_order
    from lectern.functions.times import hour_start
    rows = sorted({(u, c, t) for u, c, t in made_up_plays(1500, 6)})
    df = spark.createDataFrame(rows, "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz")
    order = ["viewed_at", "chapter_id"]
    prev = previous_in_order(df, "user_id", hour_start("viewed_at"), order, "chapter_id", "prev")
    nxt = next_in_order(df, "user_id", hour_start("viewed_at"), order, "chapter_id", "next")
    got_prev = {(r.user_id, r.viewed_at, r.chapter_id): r.prev for r in prev.collect()}
    got_next = {(r.user_id, r.viewed_at, r.chapter_id): r.next for r in nxt.collect()}
    by_user = {}
    for u, c, t in rows:
        by_user.setdefault(u, []).append((t, c))
    for u, plays in by_user.items():
        plays.sort()
        for i, (t, c) in enumerate(plays):
            assert got_prev[(u, t, c)] == (plays[i - 1][1] if i else None)
            assert got_next[(u, t, c)] == (plays[i + 1][1] if i + 1 < len(plays) else None)


def test_hour_bucketed_sessions_equal_sorted_sessions(spark):
    from lectern.operators.sequences import sessions_by_hour
    rows = made_up_plays(2500, 9)
    df = spark.createDataFrame(rows, "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz")
    a = sorted(tuple(r) for r in sessions(df).collect())
    b = sorted(tuple(r) for r in sessions_by_hour(df).collect())
    assert a == b


def test_hour_bucketed_transitions_equal_sorted_transitions(spark):
    from lectern.operators.sequences import transitions_by_hour
    rows = made_up_plays(2500, 10)
    df = spark.createDataFrame(rows, "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz")
    assert sorted(tuple(r) for r in transitions(df).collect()) == \
        sorted(tuple(r) for r in transitions_by_hour(df).collect())
