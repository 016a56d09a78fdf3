"""Every kind of job on a folder of empty tables: no errors, no rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lectern.plans import activity, audience, engagement, learning, lectures, logs, numeric, words
from lectern.sources.tables import SCHEMAS
from lectern.streaming import logs as stream_logs
from lectern.streaming import views as stream_views

ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32(),
               "timestamp_ntz": pa.timestamp("us")}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for name, schema in SCHEMAS.items():
        fields = [pa.field(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields]
        pq.write_table(pa.Table.from_pylist([], schema=pa.schema(fields)), str(folder / f"{name}.parquet"))
    return str(folder)


JOBS = [engagement.course_engagement_ranking, engagement.course_viewer_groups, engagement.co_viewed_courses,
        words.keyword_ranking, words.word_frequency_ranking, words.approx_top_keywords, words.subtitle_cues,
        words.course_similarity, logs.log_level_counts, logs.log_event_times, activity.viewing_sessions,
        activity.chapter_transition_rank, activity.view_export_ingest, learning.course_topic_clusters,
        lectures.lecture_search_index, lectures.heard_keyword_ranking, lectures.subtitle_vocabulary_growth,
        lectures.chapter_pace_retention, lectures.course_completion_funnel_by_week,
        lectures.viewer_retention_cohorts, lectures.staff_view_share,
        audience.peak_concurrent_viewers, audience.outage_viewer_impact, audience.course_survival_curve,
        audience.common_chapter_paths, audience.rolling_active_viewers, audience.course_key_phrases,
        audience.ranked_lecture_search, stream_views.chapter_first_views_stream, stream_views.course_progress_stream,
        learning.completion_predictor, learning.course_recommendations, stream_views.views_per_hour_stream,
        stream_logs.log_levels_per_minute_stream, audience.next_course_after_completion,
        audience.course_score_history, audience.viewer_data_erasure, words.misspelt_words, logs.log_templates]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_empty_numbers_summary(spark, empty_dir):
    row = numeric.numeric_summary(spark, empty_dir).first()
    assert (row.total, row.row_count, row.value_count) == (None, 0, 0)
