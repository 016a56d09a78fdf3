"""Jobs without a fixed result: sketches within their bounds, models checked
by held-out accuracy and by separations built into the input."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from lectern.operators import learning as ML
from lectern.plans import engagement, learning, words


def test_approx_viewers_within_five_percent(spark, sf001, duck):
    got = {r.course_id: r.approx_viewers for r in engagement.approx_course_viewers(spark, sf001).collect()}
    exact = dict(duck.execute("""
        SELECT c.course_id, count(DISTINCT v.user_id) FROM chapter_views v JOIN chapters c USING (chapter_id)
        WHERE v.user_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_top_keywords_within_their_bounds(spark, sf001):
    true = {r.word: r.occurrences for r in words.word_counts(spark, sf001).collect()}
    got = {r.word: r.approx_occurrences for r in words.approx_top_keywords(spark, sf001).collect()}
    total = sum(true.values())
    assert {w for w, n in true.items() if n >= 0.01 * total} <= set(got)
    assert all(true[w] >= 0.005 * total and abs(n - true[w]) <= 0.001 * total for w, n in got.items())


def test_percentiles_within_one_percent_of_rank(spark, sf001):
    got = {r.course_id: (r.pairs, r.p50, r.p90) for r in engagement.completion_percentiles(spark, sf001).collect()}
    progress = engagement.user_course_progress(spark, sf001).select("course_id", "percent").collect()
    by_course = {}
    for r in progress:
        by_course.setdefault(r.course_id, []).append(r.percent)
    for c, values in by_course.items():
        values.sort()
        n = len(values)
        pairs, p50, p90 = got[c]
        assert pairs == n
        slack = -(-n // 100)
        for q, v in ((0.5, p50), (0.9, p90)):
            target = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack + 1


def test_completion_predictor_finds_completions(spark, sf001, duck):
    scored = learning.completion_predictor(spark, sf001).cache()
    started = duck.execute("""SELECT count(DISTINCT (course_id, user_id)) FROM chapter_views JOIN chapters
        USING (chapter_id) WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL""").fetchone()[0]
    assert scored.count() == started
    right = {r.actual: r.share for r in scored.groupBy("actual").agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("int")).alias("share")).collect()}
    # A constant answer is right for one of the two outcomes, 0.5 on average.
    assert right[1] > 0.5 and (right[0] + right[1]) / 2 > 0.6, right


def test_topics_separate_distinct_vocabularies(spark):
    rnd = random.Random(9)
    # made-up vocabularies: courses 1-6 talk about one subject, 7-12 about another
    a = ["spark", "shuffle", "executor", "partition", "stage"]
    b = ["violin", "melody", "chord", "rhythm", "tempo"]
    rows = []
    for course in range(1, 13):
        vocab = a if course <= 6 else b
        for _ in range(200):
            rows.append((course, rnd.choice(vocab), 1))
    counts = spark.createDataFrame(rows, "course_id bigint, word string, n bigint") \
        .groupBy("course_id", "word").agg(F.sum("n").alias("n"))
    topics = {r.course_id: r.topic for r in ML.topic_clusters(counts, k=2).collect()}
    assert len({topics[c] for c in range(1, 7)}) == 1
    assert len({topics[c] for c in range(7, 13)}) == 1
    assert topics[1] != topics[7]


def test_recommendations_skip_started_courses(spark, sf001):
    recs = learning.course_recommendations(spark, sf001, k=3).cache()
    progress = engagement.user_course_progress(spark, sf001).select("user_id", "course_id")
    assert recs.join(progress, ["user_id", "course_id"]).count() == 0
    assert recs.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 3
    assert recs.count() > 0


@pytest.mark.parametrize("listed", [1, 4, 100])
def test_recommendations_equal_all_scores(spark, listed):
    """However few links are summed first, the result is that of all links."""
    rnd = random.Random(3)
    courses = {u: {min(int(rnd.expovariate(0.12)), 39) for _ in range(rnd.choice([1, 2, 3, 12]))} for u in range(60)}
    progress = spark.createDataFrame([(u, c) for u in courses for c in courses[u]], "user_id long, course_id long")
    expected = set()
    for user, own in courses.items():
        scores = collections.Counter(c for other in courses.values() for _ in own & other for c in other - own)
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:3]
        expected |= {(user, place, c, float(n)) for place, (c, n) in enumerate(best, 1)}
    assert {tuple(r) for r in ML.recommend_courses(progress, 3, listed).collect()} == expected


def test_every_viewer_gets_a_segment(spark, sf001):
    seg = learning.viewer_segments(spark, sf001, k=4)
    viewers = (spark.read.parquet(f"{sf001}/chapter_views.parquet")
               .where("user_id IS NOT NULL AND chapter_id IS NOT NULL").select("user_id").distinct().count())
    assert seg.count() == viewers
    assert seg.select("segment").distinct().count() == 4


def test_recommendations_recover_held_out_courses(spark, sf001):
    """Hide one started course of every user with at least three and check
    that it comes back in the top five far more often than chance."""
    progress = engagement.user_course_progress(spark, sf001)
    counts = progress.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = progress.join(counts.where("n >= 3"), "user_id").withColumn(
        "_h", F.row_number().over(__import__("pyspark.sql", fromlist=["Window"]).Window
                                  .partitionBy("user_id").orderBy(F.xxhash64("course_id", "user_id"))))
    hidden = ranked.where("_h = 1").select("user_id", "course_id")
    train = progress.join(hidden, ["user_id", "course_id"], "left_anti")
    recs = ML.recommend_courses(train, k=5)
    users = hidden.count()
    hits = recs.join(hidden, ["user_id", "course_id"]).count()
    n_courses = progress.select("course_id").distinct().count()
    assert users > 20
    assert hits / users > 3 * 5 / n_courses


TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT user_id, chapter_id, viewed_at, ingested_at FROM chapter_views
           WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL),
n AS (SELECT chapter_id AS a,
             lead(chapter_id) OVER (PARTITION BY user_id ORDER BY viewed_at, chapter_id) AS b FROM r)
SELECT a, b, count(*) AS w FROM n WHERE b IS NOT NULL AND a <> b GROUP BY a, b"""


def test_chapter_rank_is_the_pagerank_fixed_point(spark, sf001, duck):
    import numpy as np
    from lectern.plans import activity
    got = {r.chapter_id: r.rank for r in activity.chapter_transition_rank(spark, sf001).collect()}
    edges = duck.execute(TRANSITIONS_SQL).fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    src = np.array([idx[a] for a, _, _ in edges])
    dst = np.array([idx[b] for _, b, _ in edges])
    w = np.array([c for _, _, c in edges], dtype=float)
    out = np.bincount(src, weights=w, minlength=n)
    p = w / out[src]
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        inflow = np.bincount(dst, weights=r[src] * p, minlength=n)
        r = 0.15 / n + 0.85 * (inflow + r[out == 0].sum() / n)
    assert set(got) == set(nodes)
    rel = max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes)
    assert rel < 1e-4


def test_viewer_features_are_worked_out_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def plays(user):
        made.add(1)
        return float(user % 7)
    users = spark.range(40).select(F.col("id").alias("user_id"), plays("id").alias("plays"),
                                   *[F.lit(1.0).alias(c) for c in ML.SEGMENT_FEATURES[1:]])
    assert ML.segments(users, k=2).count() == 40
    assert made.value == 40
