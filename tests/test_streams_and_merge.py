"""Streaming jobs restarted from their checkpoints, and the progress merge."""

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lectern.operators.merge import merge_progress, progress_state
from lectern.operators.engagement import course_progress
from lectern.streaming import views as SV
from lectern.streaming import words as SW
from lectern.streaming.keyed_table import KeyedTable, summed
from lectern.streaming.sinks import latest_per_key, read_batches

from .helpers import rows_of


def split_table(src_dir, name, landing, parts):
    """Write ``parts`` Parquet files of one table into ``landing``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(landing, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in reversed(range(parts)):  # the newest rows land first
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)


def view_stream(spark, folder):
    from lectern.sources.tables import SCHEMAS
    return spark.readStream.schema(SCHEMAS["chapter_views"]).option("maxFilesPerTrigger", "1").parquet(folder)


def test_progress_stream_restart_gives_the_batch_table(spark, workdir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    split_table(src, "chapter_views", f"{workdir}/all", 4)
    os.makedirs(f"{workdir}/landing")
    files = sorted(os.listdir(f"{workdir}/all"))
    chapters = spark.read.parquet(f"{src}/chapters.parquet")
    for n in files[:2]:
        shutil.copy2(f"{workdir}/all/{n}", f"{workdir}/landing/{n}")
    SV.progress_updates(view_stream(spark, f"{workdir}/landing"), chapters, f"{workdir}/out", f"{workdir}/ckpt")
    for n in files[2:]:
        shutil.copy2(f"{workdir}/all/{n}", f"{workdir}/landing/{n}")
    SV.progress_updates(view_stream(spark, f"{workdir}/landing"), chapters, f"{workdir}/out", f"{workdir}/ckpt")
    got = SV.progress_table(spark, f"{workdir}/out")
    views = spark.read.parquet(f"{src}/chapter_views.parquet")
    assert rows_of(got) == rows_of(course_progress(views, chapters))


def test_dedup_stream_restart_does_not_repeat_rows(spark, workdir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    split_table(src, "chapter_views", f"{workdir}/landing", 3)
    SV.dedup_views(view_stream(spark, f"{workdir}/landing"), f"{workdir}/out", f"{workdir}/ckpt")
    SV.dedup_views(view_stream(spark, f"{workdir}/landing"), f"{workdir}/out", f"{workdir}/ckpt")
    got = read_batches(spark, f"{workdir}/out").select(*SV.VIEW_COLUMNS)
    views = spark.read.parquet(f"{src}/chapter_views.parquet")
    assert rows_of(got) == rows_of(views.distinct())


def test_live_word_counts_in_several_batches(spark, workdir):
    from lectern.sources.tables import SCHEMAS
    from lectern.operators.words import word_counts
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    split_table(src, "subtitles", f"{workdir}/landing", 3)
    stream = spark.readStream.schema(SCHEMAS["subtitles"]).option("maxFilesPerTrigger", "1") \
        .parquet(f"{workdir}/landing")
    boring = spark.read.parquet(f"{src}/boring_words.parquet")
    SW.word_count_updates(stream, boring, f"{workdir}/out", f"{workdir}/ckpt")
    # a restart from the checkpoint finds nothing new and counts nothing twice
    SW.word_count_updates(stream, boring, f"{workdir}/out", f"{workdir}/ckpt")
    got = SW.live_counts(spark, f"{workdir}/out").rows()
    assert len(os.listdir(f"{workdir}/out/rows")) == 3
    want = word_counts(spark.read.parquet(f"{src}/subtitles.parquet"), boring)
    assert rows_of(got) == rows_of(want)


def test_merge_is_exact_and_idempotent(spark, sf001):
    views = spark.read.parquet(f"{sf001}/chapter_views.parquet")
    chapters = spark.read.parquet(f"{sf001}/chapters.parquet")
    cutoff = F.to_timestamp_ntz(F.lit("2026-03-01 00:00:00"))
    old = progress_state(views.where(F.col("ingested_at") < cutoff), chapters).cache()
    new = views.where(F.col("ingested_at") >= cutoff)
    once = merge_progress(old, new, chapters).cache()
    twice = merge_progress(once, new, chapters)
    cols = ["course_id", "user_id", "viewed", "total", "percent", "score"]
    assert rows_of(once.select(cols)) == rows_of(course_progress(views, chapters))
    assert rows_of(twice.select(cols)) == rows_of(once.select(cols))


def test_views_per_hour_over_several_batches(spark, workdir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    split_table(src, "chapter_views", f"{workdir}/landing", 5)
    SV.hourly_partials(view_stream(spark, f"{workdir}/landing"), f"{workdir}/out", f"{workdir}/ckpt")
    SV.hourly_partials(view_stream(spark, f"{workdir}/landing"), f"{workdir}/out", f"{workdir}/ckpt")
    got = SV.hourly_report(read_batches(spark, f"{workdir}/out/partials"))
    closed = latest_per_key(read_batches(spark, f"{workdir}/out/closed"), ["window_start"])
    # the closed hours carry the on-time plays the final table has for them
    assert closed.count() > 0
    final = {r.window_start: (r.plays, r.viewers) for r in got.collect()}
    for r in closed.collect():
        assert (r.plays, r.viewers) == final[r.window_start]
    views = spark.read.parquet(f"{src}/chapter_views.parquet").where("viewed_at IS NOT NULL").distinct()
    start = F.make_timestamp_ntz(F.year("viewed_at"), F.month("viewed_at"), F.dayofmonth("viewed_at"),
                                 F.hour("viewed_at"), F.lit(0), F.lit(0))
    late = F.col("ingested_at") > F.col("window_start") + F.expr("INTERVAL 2 HOURS")
    want = (views.withColumn("window_start", start).groupBy("window_start").agg(
        F.count(F.when(~late, 1)).alias("plays"), F.count(F.when(late, 1)).alias("late_plays"),
        F.count_distinct(F.when(~late, F.col("user_id"))).alias("viewers"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                "plays", "late_plays", "viewers"))
    assert rows_of(got) == rows_of(want)


def test_log_counts_survive_order_and_restarts(spark, workdir):
    from lectern.sources.tables import SCHEMAS
    from lectern.streaming import logs as SL
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    split_table(src, "app_logs", f"{workdir}/landing", 3)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for _ in range(2):
            stream = spark.readStream.schema(SCHEMAS["app_logs"]).option("maxFilesPerTrigger", "1") \
                .parquet(f"{workdir}/landing")
            SL.level_minutes(stream, f"{workdir}/levels", f"{workdir}/levels-ckpt")
            SL.error_windows(stream, f"{workdir}/errors", f"{workdir}/errors-ckpt")
        levels = SL.level_minute_table(spark, f"{workdir}/levels").collect()
        alerts = SL.error_alerts(spark, f"{workdir}/errors", 1).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    lines, errors = Counter(), Counter()
    for row in pq.read_table(os.path.join(src, "app_logs.parquet")).to_pylist():
        at, level = row["received_at"].replace(second=0, microsecond=0), row["line"].split(":")[0]
        lines[at, level] += 1
        if level in ("ERROR", "FATAL"):
            errors[row["host"], at.replace(minute=at.minute // 5 * 5)] += 1
    assert {(r.window_start, r.level): r.line_count for r in levels} == lines
    assert len(levels) == len(lines)
    assert {(r.host, r.window_start): r.error_lines for r in alerts} == errors


def test_hourly_plays_count_every_row_in_any_order(spark, workdir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    split_table(src, "chapter_views", f"{workdir}/landing", 4)
    for _ in range(2):
        SV.hourly_partials(view_stream(spark, f"{workdir}/landing"), f"{workdir}/out", f"{workdir}/ckpt")
    got = SV.hourly_report(read_batches(spark, f"{workdir}/out/partials")).agg(
        F.sum(F.col("plays") + F.col("late_plays"))).first()[0]
    views = spark.read.parquet(f"{src}/chapter_views.parquet").distinct()
    assert got == views.where("viewed_at is not null").count()


def test_keyed_table_rewrites_touched_buckets_only(spark, workdir):
    table = KeyedTable(spark, workdir, "k bigint, n bigint", "k", buckets=8)
    merge = summed(["k"], n=F.sum)

    def add(batch, *rows):
        table.update(spark.createDataFrame(rows, "k bigint, n bigint"), batch, merge)

    assert rows_of(table.rows()) == []
    add(0)  # a batch without rows
    add(1, *[(k, 1) for k in range(40)])
    before = table.rows()
    add(2, (3, 5), (100, 2))
    add(2, (3, 5), (100, 2))  # repeated after a restart
    add(1, (3, 9))
    after = {k: 1 for k in range(40)} | {3: 6, 100: 2}
    assert rows_of(table.rows()) == sorted(after.items())
    assert rows_of(before) == [(k, 1) for k in range(40)]  # a reader keeps the version it began with
    written = [f for f in os.listdir(f"{workdir}/rows/version=2") if f.startswith("bucket=")]
    assert len(written) == spark.createDataFrame([(3,), (100,)], "k bigint").select(table.bucket).distinct().count()
    # An update that stopped before its manifest leaves no trace.
    spark.createDataFrame([(3, 77)], "k bigint, n bigint").write.parquet(f"{workdir}/rows/version=3/bucket=0")
    assert rows_of(table.rows()) == sorted(after.items())
    add(3, (3, 1))
    assert dict(rows_of(table.rows())) == after | {3: 7}


def test_users_of_an_hour_are_dealt_over_all_parts(spark):
    hours = SV.hourly_report(spark.createDataFrame([], SV.PARTIAL_SCHEMA))
    plan = hours._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(window_start" in plan and "REPARTITION_BY_NUM" in plan
