"""Times are timestamp_ntz: results must not depend on the session time zone,
including across daylight-saving changes inside the data's date range."""

import pytest

from lectern.plans import activity, activity_sql, engagement, engagement_sql
from lectern.streaming import streaming_sql
from lectern.streaming import views as stream_views

from .helpers import assert_same

JOBS = [
    (activity.late_view_audit, activity_sql.LATE_VIEW_AUDIT_SQL),
    (activity.viewing_sessions, activity_sql.VIEWING_SESSIONS_SQL),
    (activity.view_quality_report, activity_sql.VIEW_QUALITY_REPORT_SQL),
    (activity.hourly_view_profile, activity_sql.HOURLY_VIEW_PROFILE_SQL),
    (engagement.weekly_course_ranking, engagement_sql.WEEKLY_COURSE_RANKING_SQL),
    (stream_views.views_per_hour_stream, streaming_sql.VIEWS_PER_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_results_ignore_session_time_zone(spark, sf001, duck, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, sf001), duck, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
