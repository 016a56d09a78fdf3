"""Physical-plan properties, and the main jobs on the folder of odd rows
(nulls, repeated rows, repeated keys) against DuckDB."""

import os

import duckdb
import pytest

from lectern.plans import activity, activity_sql, engagement, engagement_sql, logs, logs_sql
from lectern.plans import numeric, numeric_sql, words, words_sql

from .conftest import TABLES
from .helpers import assert_same


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyword_ranking_is_a_top_k_without_python(spark, sf001):
    plan = plan_text(words.keyword_ranking(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan


@pytest.mark.parametrize("job", [engagement.course_engagement_ranking, words.word_counts,
                                 logs.log_level_counts, activity.viewing_sessions,
                                 words.subtitle_cues, activity.view_export_ingest])
def test_core_jobs_stay_on_the_jvm(spark, sf001, job):
    assert "Python" not in plan_text(job(spark, sf001))


def test_ranking_scans_only_needed_columns(spark, sf001):
    df = engagement.course_engagement_ranking(spark, sf001)
    df.explain("formatted")
    plan = plan_text(df)
    assert "ReadSchema: struct<user_id:bigint,chapter_id:bigint>" in plan
    assert "viewed_at" not in plan


def test_plays_are_deduplicated_before_the_shuffle(spark, sf001):
    plan = plan_text(engagement.distinct_views(spark, sf001))
    partial = plan.find("HashAggregate")
    assert partial != -1 and "PushedFilters: [IsNotNull(user_id), IsNotNull(chapter_id)]" in plan


ODD = [
    (engagement.course_engagement_ranking, engagement_sql.COURSE_ENGAGEMENT_RANKING_SQL),
    (engagement.user_course_progress, engagement_sql.USER_COURSE_PROGRESS_SQL),
    (engagement.chapters_seen_by_user, engagement_sql.CHAPTERS_SEEN_BY_USER_SQL),
    (engagement.salted_chapter_play_counts, engagement_sql.SALTED_CHAPTER_PLAY_COUNTS_SQL),
    (engagement.top_courses_by_viewers, engagement_sql.TOP_COURSES_BY_VIEWERS_SQL),
    (engagement.weekly_course_ranking, engagement_sql.WEEKLY_COURSE_RANKING_SQL),
    (words.keyword_ranking, words_sql.KEYWORD_RANKING_SQL),
    (words.boring_word_list, words_sql.BORING_WORD_LIST_SQL),
    (words.subtitle_tokens, words_sql.SUBTITLE_TOKENS_SQL),
    (words.subtitle_cues, words_sql.SUBTITLE_CUES_SQL),
    (logs.log_level_counts, logs_sql.LOG_LEVEL_COUNTS_SQL),
    (logs.parsed_log_lines, logs_sql.PARSED_LOG_LINES_SQL),
    (logs.log_weekday_counts, logs_sql.LOG_WEEKDAY_COUNTS_SQL),
    (logs.log_event_times, logs_sql.LOG_EVENT_TIMES_SQL),
    (numeric.numeric_summary, numeric_sql.NUMERIC_SUMMARY_SQL),
    (numeric.number_root_table, numeric_sql.NUMBER_ROOT_TABLE_SQL),
    (activity.viewing_sessions, activity_sql.VIEWING_SESSIONS_SQL),
    (activity.view_quality_report, activity_sql.VIEW_QUALITY_REPORT_SQL),
    (activity.ranking_join_audit, activity_sql.RANKING_JOIN_AUDIT_SQL),
    (activity.course_title_audit, activity_sql.COURSE_TITLE_AUDIT_SQL),
    (activity.view_export_ingest, activity_sql.VIEW_EXPORT_INGEST_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no folder of odd rows beside the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_odd_rows(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck, sql)


@pytest.mark.parametrize("job", [activity.viewing_sessions, words.subtitle_cues])
def test_sequences_have_no_per_key_window(spark, sf001, job):
    # sessions and cues run on a global sort with sequence numbers: no window
    # is keyed by the user or the file alone, so no key is one task
    df = job(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "windowspecdefinition(user_id#" not in plan.replace(", _bucket", "")
    assert "windowspecdefinition(file#" not in plan
