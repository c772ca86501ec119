"""Absences, win-back offers and support terms against reference SQL."""

import pytest

from guestlapse.plans import winback, winback_sql
from tests.helpers import assert_same_rows, data_dir, duck

CASES = {
    "curve": (winback.guest_return_curve_job, winback_sql.GUEST_RETURN_CURVE_SQL),
    "campaign": (winback.campaign_retention_roi_job, winback_sql.CAMPAIGN_RETENTION_ROI_SQL),
    "terms": (winback.support_text_features_job, winback_sql.SUPPORT_TEXT_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(folder)), sql, duck(data_dir(folder)))


def test_terms_keep_accents_and_split_at_other_characters(spark):
    logs = [("a", 1, "Café—café x2 é!"), ("a", 1, "Café—café x2 é!"), ("b", 2, "X2"), ("c", 2, None), ("d", 2, " ?"), ("e", 3, "x2")]
    table = spark.createDataFrame(logs, "interaction_id string, customer_id long, log_text string").selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' as date")
    got = {(r.customer_id, r.term): (r.occurrences, r.customers_with_term, round(r.weight, 6)) for r in winback.support_terms(spark.range(1, 3).withColumnRenamed("id", "customer_id"), table).collect()}
    assert got == {(1, "café"): (2, 1, 0.81093), (1, "x2"): (1, 2, 0.0), (1, "é"): (1, 1, 0.405465), (2, "x2"): (1, 2, 0.0)}
