"""Audit of the maintained store, profile of the stratified split, and support-contact features."""

from guestlapse.plans import features, maintenance, reports, splits


def test_store_audit_counts_the_merged_tables(spark, sf001):
    audit = maintenance.store_quality_audit_job(spark, sf001).collect()
    left = {r.table_name: r.remaining_rows for r in maintenance.weekly_refresh_job(spark, sf001).collect()}
    assert len(audit) == 11 and all(r.table_rows == left[r.table_name] for r in audit)
    assert sum(r.is_first_failure for r in audit) <= 3 and all(0 <= r.failed_rows <= r.table_rows for r in audit)


def test_stratified_profile(spark, sf001):
    split = splits.stratified_split_job(spark, sf001).collect()
    for row in splits.stratified_split_profile_job(spark, sf001).collect():
        own = [r.is_churned for r in split if r.split == row.split]
        assert (row.rows, row.share) == (len(own), len(own) / len(split))
        assert abs(row.churn_rate - sum(own) / len(own)) < 1e-12


def test_support_contacts(spark):
    import datetime as dt

    day = lambda text: dt.datetime.fromisoformat(text)
    master = spark.createDataFrame([(1, 0), (2, 1)], "customer_id long, is_churned int")
    # Made-up interactions: a repeated row, one after the reference date, one 90 days before it.
    rows = [("a", 1, day("2025-01-05 10:00"), None), ("a", 1, day("2025-01-05 10:00"), None), ("b", 1, day("2025-01-07"), "x")]
    rows += [("c", 1, day("2024-10-08"), ""), ("d", 1, day("2024-10-09 23:59"), "x"), ("e", 9, day("2024-12-01"), "x")]
    logs = spark.createDataFrame(rows, "interaction_id string, customer_id long, date timestamp_ntz, log_text string")
    got = sorted(tuple(r) for r in features.with_support_contacts(master, logs, "2025-01-06").collect())
    assert got == [(1, 0, 3, 2, 1), (2, 1, 0, 0, 9999)]


def test_support_contacts_agree_with_the_churn_report(spark, sf001):
    from pyspark.sql import functions as F

    table = features.customer_support_features_job(spark, sf001)
    assert table.columns[:19] == features.master_dataset_job(spark, sf001).columns
    totals = table.groupBy("job_category", "is_churned").agg(F.sum("support_contacts").alias("n")).collect()
    report = reports.support_contact_by_churn_job(spark, sf001).collect()
    assert {(r.job_category, r.is_churned): r.n for r in totals} == {(r.job_category, r.is_churned): r.logs for r in report}
