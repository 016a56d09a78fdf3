"""Concurrency, overlaps, survival, paths and estimates on small tables made up for the tests."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lectern.operators import audience as A
from lectern.operators.sketches import daily_viewer_sketches, rolling_viewers, viewers_between

START = datetime(2026, 3, 1)
CHAPTERS = [(c, 1 + (c >= 100)) for c in [*range(10), *range(100, 104)]]


def views_of(spark, rows):
    """Plays at so many minutes after the start."""
    plays = [(u, c, None if m is None else START + timedelta(minutes=m)) for u, c, m in rows]
    return spark.createDataFrame(plays, "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz")


def chapters_of(spark):
    return spark.createDataFrame(CHAPTERS, "chapter_id bigint, course_id bigint")


def test_peak_of_a_busy_course_equals_a_count_at_every_minute(spark):
    rnd = random.Random(1)
    rows = [(rnd.randint(1, 60), rnd.randint(0, 9), rnd.randint(0, 3000)) for _ in range(2500)]
    rows += [(1, 100, 5), (1, 100, 5), (1, 101, 35), (2, 100, 35), (3, 100, 64), (None, 100, 35), (4, 999, 35)]
    found = {r.course_id: (r.peak_viewers, r.peak_at) for r in
             A.peak_concurrency(views_of(spark, rows), chapters_of(spark)).collect()}
    counts = [len({u for u, c, m in rows if c < 10 and m <= at < m + 30}) for at in range(3031)]
    assert found[1] == (max(counts), START + timedelta(minutes=counts.index(max(counts))))
    assert found[2] == (3, START + timedelta(minutes=64))


def test_stays_are_held_in_parts_that_are_not_merged(spark):
    peaks = A.peak_concurrency(views_of(spark, [(1, 0, 5)]), chapters_of(spark))
    assert peaks._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 2


def test_overlaps_are_found_once(spark):
    rnd = random.Random(2)

    def spans(n):
        starts = [rnd.randint(0, 5000) for _ in range(n)]
        return [(k, s, s + rnd.choice([0, 1, 59, 60, 4000])) for k, s in enumerate(starts)]
    left, right = spans(60), spans(80)
    at = [START + timedelta(minutes=m) for m in range(9001)]
    frames = [spark.createDataFrame([(k, at[a], at[b]) for k, a, b in rows], schema) for rows, schema in
              ((left, "l int, l1 timestamp_ntz, l2 timestamp_ntz"), (right, "r int, r1 timestamp_ntz, r2 timestamp_ntz"))]
    found = sorted((x.l, x.r) for x in A.overlapping(*frames, ("l1", "l2"), ("r1", "r2")).collect())
    assert found == sorted((i, j) for i, a, b in left for j, c, d in right if a <= d and c <= b)


def test_survival_by_hand(spark):
    day = 1440
    rows = [(u, 0, 0) for u in range(1, 7)]
    rows += [(2, 1, 2 * day), (3, 1, 2 * day), (4, 1, 5 * day), (5, 1, 30 * day), (6, 1, 2 * day)]
    rows += [(6, c, 2 * day - 1) for c in range(10)]  # all chapters seen, so done and not lost
    curve = A.survival_curve(views_of(spark, rows), chapters_of(spark)).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.lost) for r in curve] == [(0, 6, 1), (2, 5, 2), (5, 2, 1)]
    assert [round(r.survival, 6) for r in curve] == [round(5 / 6, 6), 0.5, 0.25]


def test_paths_leave_out_direct_repeats(spark):
    rows = [(u, c, 10 * k + u) for u in range(3) for k, c in enumerate([0, 0, 1, 2, 0, 1])] + [(9, 5, 1)]
    paths = A.common_paths(views_of(spark, rows), chapters_of(spark), min_viewers=3, min_share=0.75)
    found = {r.path: (r.chapters, r.viewers, r.share) for r in paths.collect()}
    whole = "0 1 2 0 1".split()
    want = {" ".join(whole[a:b]) for a in range(5) for b in range(a + 2, 6)}
    assert set(found) == want and found["0 1 2 0 1"] == (5, 3, 0.75)


def test_viewers_of_spans_from_daily_sketches(spark):
    views = spark.range(60_000).select(
        (F.col("id") % 7919).alias("user_id"),
        (F.lit("2026-01-01").cast("timestamp_ntz") + F.make_dt_interval((F.col("id") % 40).cast("int"))).alias("viewed_at"))
    sketches = daily_viewer_sketches(views.where("day(viewed_at) != 9 or month(viewed_at) != 1"))
    rows = views.collect()
    seen = {r.day: r for r in rolling_viewers(sketches).collect()}
    assert len(seen) == 39
    for day, row in seen.items():
        for span, estimate in ((7, row.viewers_7d), (28, row.viewers_28d)):
            exact = len({r.user_id for r in rows if 0 <= (day - r.viewed_at.date()).days < span
                         and r.viewed_at.date().isoformat() != "2026-01-09"})
            assert abs(estimate - exact) <= 0.05 * exact
    assert viewers_between(sketches, "2026-01-09", "2026-01-09").first().viewers == 0


def test_paths_of_a_viewer_are_told_apart_where_they_are_made(spark, monkeypatch):
    """Each length moves the viewers' places once at most; the rest are counts."""
    plans = []
    stored = A.stored

    def recorded(df, name):
        if name == "common-paths":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(A, "stored", recorded)
    views = spark.sql("""SELECT u AS user_id, c AS chapter_id, timestamp_ntz'2026-01-05' + make_dt_interval(0, c) AS viewed_at
                         FROM (SELECT explode(sequence(1L, 4L)) AS u) LATERAL VIEW explode(sequence(1L, 4L)) AS c""")
    chapters = spark.sql("SELECT explode(sequence(1L, 4L)) AS chapter_id, 7L AS course_id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        paths = {r.path for r in A.common_paths(views, chapters, min_viewers=3).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert paths == {"1 2", "2 3", "3 4", "1 2 3", "2 3 4", "1 2 3 4"}
    for plan in plans:
        assert sum("Exchange hashpartitioning" in line and "user_id#" in line for line in plan.splitlines()) <= 1
