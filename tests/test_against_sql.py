"""Every job whose result SQL can state, against DuckDB on the same tables."""

import pytest

from lectern.plans import activity, activity_sql, audience, audience_sql, engagement, engagement_sql, lectures, lectures_sql, logs, logs_sql
from lectern.plans import numeric, numeric_sql, words, words_sql
from lectern.streaming import logs as stream_logs
from lectern.streaming import streaming_sql
from lectern.streaming import views as stream_views
from lectern.streaming import words as stream_words

from .helpers import assert_same, rows_of

CASES = [
    (engagement.course_engagement_ranking, engagement_sql.COURSE_ENGAGEMENT_RANKING_SQL),
    (engagement.distinct_views, engagement_sql.DISTINCT_VIEWS_SQL),
    (engagement.views_with_course, engagement_sql.VIEWS_WITH_COURSE_SQL),
    (engagement.course_chapter_counts, engagement_sql.COURSE_CHAPTER_COUNTS_SQL),
    (engagement.user_course_progress, engagement_sql.USER_COURSE_PROGRESS_SQL),
    (engagement.course_score_totals, engagement_sql.COURSE_SCORE_TOTALS_SQL),
    (engagement.course_ranking_report, engagement_sql.COURSE_RANKING_REPORT_SQL),
    (engagement.course_chapters, engagement_sql.COURSE_CHAPTERS_SQL),
    (engagement.course_chapter_count_lookup, engagement_sql.COURSE_CHAPTER_COUNT_LOOKUP_SQL),
    (engagement.lowest_scoring_courses, engagement_sql.LOWEST_SCORING_COURSES_SQL),
    (engagement.chapters_seen_by_user, engagement_sql.CHAPTERS_SEEN_BY_USER_SQL),
    (engagement.salted_chapter_play_counts, engagement_sql.SALTED_CHAPTER_PLAY_COUNTS_SQL),
    (engagement.score_band_distribution, engagement_sql.SCORE_BAND_DISTRIBUTION_SQL),
    (engagement.user_completed_courses, engagement_sql.USER_COMPLETED_COURSES_SQL),
    (engagement.top_courses_by_viewers, engagement_sql.TOP_COURSES_BY_VIEWERS_SQL),
    (engagement.course_dropoff_funnel, engagement_sql.COURSE_DROPOFF_FUNNEL_SQL),
    (engagement.co_viewed_courses, engagement_sql.CO_VIEWED_COURSES_SQL),
    (engagement.weekly_course_ranking, engagement_sql.WEEKLY_COURSE_RANKING_SQL),
    (engagement.course_viewer_groups, engagement_sql.COURSE_VIEWER_GROUPS_SQL),
    (engagement.progress_merge, engagement_sql.USER_COURSE_PROGRESS_SQL),
    (words.keyword_ranking, words_sql.KEYWORD_RANKING_SQL),
    (words.word_counts, words_sql.WORD_COUNTS_SQL),
    (words.word_frequency_ranking, words_sql.WORD_FREQUENCY_RANKING_SQL),
    (words.rarest_words, words_sql.RAREST_WORDS_SQL),
    (words.top_words_including_boring, words_sql.TOP_WORDS_INCLUDING_BORING_SQL),
    (words.boring_word_hits, words_sql.BORING_WORD_HITS_SQL),
    (words.boring_word_list, words_sql.BORING_WORD_LIST_SQL),
    (words.derive_boring_words, words_sql.DERIVE_BORING_WORDS_SQL),
    (words.course_top_keywords, words_sql.COURSE_TOP_KEYWORDS_SQL),
    (words.course_distinctive_words, words_sql.COURSE_DISTINCTIVE_WORDS_SQL),
    (words.course_similarity, words_sql.COURSE_SIMILARITY_SQL),
    (words.normalized_subtitle_lines, words_sql.NORMALIZED_SUBTITLE_LINES_SQL),
    (words.subtitle_tokens, words_sql.SUBTITLE_TOKENS_SQL),
    (words.token_length_histogram, words_sql.TOKEN_LENGTH_HISTOGRAM_SQL),
    (words.line_field_counts, words_sql.LINE_FIELD_COUNTS_SQL),
    (words.subtitle_cues, words_sql.SUBTITLE_CUES_SQL),
    (words.course_speaking_rate, words_sql.COURSE_SPEAKING_RATE_SQL),
    (logs.log_level_counts, logs_sql.LOG_LEVEL_COUNTS_SQL),
    (logs.log_level_report, logs_sql.LOG_LEVEL_REPORT_SQL),
    (logs.parsed_log_lines, logs_sql.PARSED_LOG_LINES_SQL),
    (logs.normalized_level_counts, logs_sql.NORMALIZED_LEVEL_COUNTS_SQL),
    (logs.host_level_counts, logs_sql.HOST_LEVEL_COUNTS_SQL),
    (logs.daily_error_counts, logs_sql.DAILY_ERROR_COUNTS_SQL),
    (logs.log_weekday_counts, logs_sql.LOG_WEEKDAY_COUNTS_SQL),
    (logs.host_error_rates, logs_sql.HOST_ERROR_RATES_SQL),
    (logs.filtered_log_tokens, logs_sql.FILTERED_LOG_TOKENS_SQL),
    (logs.log_token_counts, logs_sql.LOG_TOKEN_COUNTS_SQL),
    (logs.log_event_times, logs_sql.LOG_EVENT_TIMES_SQL),
    (numeric.numeric_summary, numeric_sql.NUMERIC_SUMMARY_SQL),
    (numeric.number_roots, numeric_sql.NUMBER_ROOTS_SQL),
    (numeric.number_root_table, numeric_sql.NUMBER_ROOT_TABLE_SQL),
    (activity.daily_active_viewers, activity_sql.DAILY_ACTIVE_VIEWERS_SQL),
    (activity.course_daily_views, activity_sql.COURSE_DAILY_VIEWS_SQL),
    (activity.hourly_view_profile, activity_sql.HOURLY_VIEW_PROFILE_SQL),
    (activity.late_view_audit, activity_sql.LATE_VIEW_AUDIT_SQL),
    (activity.chapter_first_views, activity_sql.CHAPTER_FIRST_VIEWS_SQL),
    (activity.viewing_sessions, activity_sql.VIEWING_SESSIONS_SQL),
    (activity.view_quality_report, activity_sql.VIEW_QUALITY_REPORT_SQL),
    (activity.ranking_join_audit, activity_sql.RANKING_JOIN_AUDIT_SQL),
    (activity.course_title_audit, activity_sql.COURSE_TITLE_AUDIT_SQL),
    (activity.view_export_ingest, activity_sql.VIEW_EXPORT_INGEST_SQL),
    (activity.course_ranking_from_exports, activity_sql.COURSE_RANKING_FROM_EXPORTS_SQL),
    (lectures.lecture_search_index, lectures_sql.LECTURE_SEARCH_INDEX_SQL),
    (lectures.heard_keyword_ranking, lectures_sql.HEARD_KEYWORD_RANKING_SQL),
    (lectures.subtitle_vocabulary_growth, lectures_sql.SUBTITLE_VOCABULARY_GROWTH_SQL),
    (lectures.chapter_pace_retention, lectures_sql.CHAPTER_PACE_RETENTION_SQL),
    (lectures.course_completion_funnel_by_week, lectures_sql.COURSE_COMPLETION_FUNNEL_BY_WEEK_SQL),
    (lectures.viewer_retention_cohorts, lectures_sql.VIEWER_RETENTION_COHORTS_SQL),
    (lectures.staff_view_share, lectures_sql.STAFF_VIEW_SHARE_SQL),
    (logs.log_message_patterns, logs_sql.LOG_MESSAGE_PATTERNS_SQL),
    (activity.export_reconciliation, activity_sql.EXPORT_RECONCILIATION_SQL),
    (audience.peak_concurrent_viewers, audience_sql.PEAK_CONCURRENT_VIEWERS_SQL),
    (audience.outage_viewer_impact, audience_sql.OUTAGE_VIEWER_IMPACT_SQL),
    (audience.course_survival_curve, audience_sql.COURSE_SURVIVAL_CURVE_SQL),
    (audience.common_chapter_paths, audience_sql.COMMON_CHAPTER_PATHS_SQL),
    (audience.course_key_phrases, audience_sql.COURSE_KEY_PHRASES_SQL),
    (audience.ranked_lecture_search, audience_sql.RANKED_LECTURE_SEARCH_SQL),
    (audience.next_course_after_completion, audience_sql.NEXT_COURSE_AFTER_COMPLETION_SQL),
    (audience.course_score_history, audience_sql.COURSE_SCORE_HISTORY_SQL),
    (audience.viewer_data_erasure, audience_sql.VIEWER_DATA_ERASURE_SQL),
    (words.misspelt_words, words_sql.MISSPELT_WORDS_SQL),
    (stream_views.dedup_views_stream, streaming_sql.DEDUP_VIEWS_SQL),
    (stream_views.views_per_hour_stream, streaming_sql.VIEWS_PER_HOUR_SQL),
    (stream_views.course_progress_stream, streaming_sql.COURSE_PROGRESS_SQL),
    (stream_views.chapter_first_views_stream, activity_sql.CHAPTER_FIRST_VIEWS_SQL),
    (stream_logs.log_levels_per_minute_stream, streaming_sql.LOG_LEVELS_PER_MINUTE_SQL),
    (stream_logs.error_burst_alerts, streaming_sql.ERROR_BURST_ALERTS_SQL),
    (stream_words.live_word_counts_stream, streaming_sql.LIVE_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


ORDERED = [
    (engagement.course_engagement_ranking, engagement_sql.COURSE_ENGAGEMENT_RANKING_SQL),
    (words.keyword_ranking, words_sql.KEYWORD_RANKING_SQL),
    (words.rarest_words, words_sql.RAREST_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ranked_jobs_keep_their_order(spark, sf001, duck, job, sql):
    got = [tuple(r) for r in job(spark, sf001).collect()]
    assert got == [tuple(r) for r in duck.execute(sql).fetchall()]


def test_ranking_report_files_read_in_order(spark, sf001, duck, workdir):
    engagement.course_ranking_report(spark, sf001, output=workdir + "/report")
    import glob
    lines = []
    for f in sorted(glob.glob(workdir + "/report/part-*")):
        with open(f, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    expected = [r[1] for r in duck.execute(engagement_sql.COURSE_RANKING_REPORT_SQL + " ORDER BY line_no").fetchall()]
    assert lines == expected
    assert rows_of(spark.createDataFrame([(x,) for x in lines], "l string"))
