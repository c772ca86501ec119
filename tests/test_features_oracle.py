"""Feature, label and report jobs against their reference SQL at sf0.01."""

import os

import pytest

from guestlapse.plans import features, features_sql, reports
from tests.helpers import assert_same_rows, duck

CASES = [
    ("current_bookings", features.current_bookings_job, features_sql.CURRENT_BOOKINGS_SQL),
    ("current_customers", features.current_customers_job, features_sql.CURRENT_CUSTOMERS_SQL),
    ("rfm_features", features.rfm_features_job, features_sql.RFM_FEATURES_SQL),
    ("last_completed_booking", features.last_completed_booking_job, features_sql.LAST_COMPLETED_BOOKING_SQL),
    ("off_season_guests", features.off_season_guests_job, features_sql.OFF_SEASON_GUESTS_SQL),
    ("churn_labels", features.churn_labels_job, features_sql.CHURN_LABELS_SQL),
    ("value_tier_edges", features.value_tier_edges_job, features_sql.VALUE_TIER_EDGES_SQL),
    ("master_dataset", features.master_dataset_job, features_sql.MASTER_DATASET_SQL),
    ("point_in_time_rfm", features.point_in_time_rfm_job, features_sql.POINT_IN_TIME_RFM_SQL),
    ("point_in_time_churn_labels", features.point_in_time_churn_labels_job, features_sql.POINT_IN_TIME_CHURN_LABELS_SQL),
    ("churn_overall", reports.churn_overall_job, features_sql.CHURN_OVERALL_SQL),
    ("churn_by_segment", reports.churn_by_segment_job, features_sql.CHURN_BY_SEGMENT_SQL),
    ("churn_by_join_cohort", reports.churn_by_join_cohort_job, features_sql.CHURN_BY_JOIN_COHORT_SQL),
    ("segment_channel_mix", reports.segment_channel_mix_job, features_sql.SEGMENT_CHANNEL_MIX_SQL),
    ("monthly_booking_activity", reports.monthly_booking_activity_job, features_sql.MONTHLY_BOOKING_ACTIVITY_SQL),
    ("support_contact_by_churn", reports.support_contact_by_churn_job, features_sql.SUPPORT_CONTACT_BY_CHURN_SQL),
    ("rfm_describe", reports.rfm_describe_job, features_sql.RFM_DESCRIBE_SQL),
    ("label_tier_counts", reports.label_tier_counts_job, features_sql.LABEL_TIER_COUNTS_SQL),
    ("master_preview", reports.master_preview_job, features_sql.MASTER_PREVIEW_SQL),
    ("churn_trend_monthly", reports.churn_trend_monthly_job, features_sql.CHURN_TREND_MONTHLY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, tables_dir), sql, duck(tables_dir))
