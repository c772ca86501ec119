"""Quality audits against their reference SQL, on sf0.01 and on the odd-rows tables."""

import os

import pytest

from guestlapse.plans import quality, quality_sql
from tests.helpers import assert_same_rows, duck

CASES = [
    ("dq_schema", quality.dq_schema_job, quality_sql.DQ_SCHEMA_SQL),
    ("dq_booking_values", quality.dq_booking_values_job, quality_sql.DQ_BOOKING_VALUES_SQL),
    ("dq_customer_values", quality.dq_customer_values_job, quality_sql.DQ_CUSTOMER_VALUES_SQL),
    ("dq_date_order", quality.dq_date_order_job, quality_sql.DQ_DATE_ORDER_SQL),
    ("dq_duplicate_keys", quality.dq_duplicate_keys_job, quality_sql.DQ_DUPLICATE_KEYS_SQL),
    ("dq_stay_length", quality.dq_stay_length_job, quality_sql.DQ_STAY_LENGTH_SQL),
    ("dq_support_logs", quality.dq_support_logs_job, quality_sql.DQ_SUPPORT_LOGS_SQL),
    ("dq_constraints", quality.dq_constraints_job, quality_sql.DQ_CONSTRAINTS_SQL),
    ("dq_batch_audit", quality.dq_batch_audit_job, quality_sql.DQ_BATCH_AUDIT_SQL),
    ("quality_audit", quality.quality_audit_job, quality_sql.QUALITY_AUDIT_SQL),
    ("quarantine_bookings", quality.quarantine_bookings_job, quality_sql.QUARANTINE_BOOKINGS_SQL),
    ("table_counts", quality.table_counts_job, quality_sql.TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, tables_dir), sql, duck(tables_dir))
