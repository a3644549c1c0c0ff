"""The jobs on the table copy with odd rows: nulls in every nullable column, repeated
rows and repeated keys.  Each job must still equal its SQL statement there."""

from __future__ import annotations

import os

import pytest

from socialpulse.plans import (alerts, alerts_sql, etl, etl_sql, experiments, experiments_sql,
                               reports, reports_sql)
from socialpulse.sources import ingest
from tests.conftest import assert_same_rows, data_root, duck


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("job,oracle", [
    (reports.feed_kpis_day, reports_sql.FEED_KPIS_DAY_SQL),
    (reports.feed_kpis_week, reports_sql.FEED_KPIS_WEEK_SQL),
    (reports.service_changes, reports_sql.SERVICE_CHANGES_SQL),
    (reports.audience_by_day, reports_sql.AUDIENCE_BY_DAY_SQL),
    (reports.top_posts, reports_sql.TOP_POSTS_SQL),
    (reports.feed_only_users_day, reports_sql.FEED_ONLY_USERS_DAY_SQL),
    (reports.feed_users_who_message, reports_sql.FEED_USERS_WHO_MESSAGE_SQL),
    (reports.daily_service_metrics, reports_sql.DAILY_SERVICE_METRICS_SQL),
    (reports.feed_report_chart_series, reports_sql.FEED_REPORT_CHART_SERIES_SQL),
    (etl.user_feed_activity, etl_sql.USER_FEED_ACTIVITY_SQL),
    (etl.user_message_activity, etl_sql.USER_MESSAGE_ACTIVITY_SQL),
    (etl.demographic_summary, etl_sql.DEMOGRAPHIC_SUMMARY_SQL),
    (etl.demographic_summary_as_written, etl_sql.DEMOGRAPHIC_SUMMARY_AS_WRITTEN_SQL),
    (etl.user_age_bands, etl_sql.USER_AGE_BANDS_SQL),
    (ingest.ingest_quarantine, etl_sql.INGEST_QUARANTINE_SQL),
    (alerts.alert_verdicts, alerts_sql.ALERT_VERDICTS_SQL),
    (alerts.alert_chart_series, alerts_sql.ALERT_CHART_SERIES_SQL),
    (alerts.alert_replay, alerts_sql.ALERT_REPLAY_SQL),
    (experiments.user_ctr, experiments_sql.USER_CTR_SQL),
    (experiments.welch_ttest_ctr, experiments_sql.WELCH_TTEST_CTR_SQL),
    (experiments.mann_whitney_ctr, experiments_sql.MANN_WHITNEY_CTR_SQL),
    (experiments.mann_whitney_buckets, experiments_sql.MANN_WHITNEY_BUCKETS_SQL),
    (experiments.welch_smoothed, experiments_sql.WELCH_SMOOTHED_SQL),
    (experiments.welch_linearized, experiments_sql.WELCH_LINEARIZED_SQL),
    (experiments.ctr_histogram_by_arm, experiments_sql.CTR_HISTOGRAM_BY_ARM_SQL),
])
def test_job_matches_sql_on_odd_rows(spark, odd, job, oracle):
    assert_same_rows(job(spark, odd), duck(odd, oracle))
