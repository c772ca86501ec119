"""Weekly batch operators, retention and store jobs against reference SQL, on sf0.01 and the odd-rows tables."""

import os

import pytest

from guestlapse.plans import batch, maintenance, maintenance_sql as q, retention
from tests.helpers import assert_same_rows, duck

CASES = [
    ("assign_customer_keys", batch.assign_customer_keys_job, q.ASSIGN_CUSTOMER_KEYS_SQL),
    ("resolve_batch_guests", batch.resolve_batch_guests_job, q.RESOLVE_BATCH_GUESTS_SQL),
    ("booking_upsert", batch.booking_upsert_job, q.BOOKING_UPSERT_SQL),
    ("resent_booking_changes", batch.resent_booking_changes_job, q.RESENT_BOOKING_CHANGES_SQL),
    ("retention_window", retention.retention_window_job, q.RETENTION_WINDOW_SQL),
    ("prune_customers", retention.prune_customers_job, q.PRUNE_CUSTOMERS_SQL),
    ("retention_cleanup", maintenance.retention_cleanup_job, q.RETENTION_CLEANUP_SQL),
    ("historical_load", maintenance.historical_load_job, q.HISTORICAL_LOAD_SQL),
    ("weekly_refresh", maintenance.weekly_refresh_job, q.WEEKLY_REFRESH_SQL),
    ("weekly_refresh_restart", maintenance.weekly_refresh_restart_job, q.WEEKLY_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, tables_dir), sql, duck(tables_dir))


def test_booking_ids_unique_and_stable(spark, sf001):
    from guestlapse.sources.tables import read_table

    a = batch.assign_booking_ids_job(spark, sf001)
    assigned = a.where("id_assigned").select("booking_id").collect()
    ids = [r.booking_id for r in assigned]
    assert len(ids) == len(set(ids)) and all(len(i) == 36 and i == i.lower() for i in ids)
    stored = {r.booking_id for r in read_table(spark, sf001, "bookings").select("booking_id").distinct().collect()}
    assert not (set(ids) & stored)
    again = {r.booking_id for r in batch.assign_booking_ids_job(spark, sf001).where("id_assigned").collect()}
    assert again == set(ids)


def test_retention_idempotent(spark, sf001):
    from guestlapse.session import run_dir
    from guestlapse.sources.store import Store

    store = Store(spark, f"{run_dir(spark, 'test_retention')}/store")
    maintenance.historical_load(spark, sf001, store)
    maintenance.retention_cleanup(spark, store)
    again = maintenance.retention_cleanup(spark, store).collect()
    assert all(r.deleted_rows == 0 for r in again)


def test_historical_load_rejects_mistyped_file(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from guestlapse.session import run_dir
    from guestlapse.sources.store import Store

    # Made-up tables: customers stores age as text, which the load must reject.
    pq.write_table(pa.table({"customer_id": [1], "join_date": [None], "age": ["forty"], "job_category": ["x"]}), tmp_path / "customers.parquet")
    pq.write_table(pa.table({"booking_id": ["b"]}), tmp_path / "bookings.parquet")
    pq.write_table(pa.table({"interaction_id": ["i"]}), tmp_path / "support_logs.parquet")
    store = Store(spark, f"{run_dir(spark, 'test_reject')}/store")
    with pytest.raises(ValueError):
        maintenance.historical_load(spark, str(tmp_path), store)
    assert store.version() == 0


def test_booking_ids_differ_by_microsecond_and_null(spark):
    import datetime as dt

    from guestlapse import schemas

    columns = schemas.TABLES["booking_batch"]
    base = {f.name: None for f in columns} | {"customer_id": 1, "status": "Checked-Out", "received_at": dt.datetime(2025, 1, 1, 0, 0, 0, 1)}
    rows = [base, base | {"received_at": dt.datetime(2025, 1, 1, 0, 0, 0, 2)}, base | {"status": None}, base | {"status": ""}, base]
    df = spark.createDataFrame([tuple(r[f.name] for f in columns) for r in rows], columns)
    ids = [r.booking_id for r in batch.assign_booking_ids(df).collect()]
    assert len(ids) == len(set(ids)) == 4


def test_week_applies_again_after_a_reload(spark, sf001):
    from guestlapse.session import run_dir
    from guestlapse.sources.store import Store

    def contents(store):
        tables = [store.read("customers"), maintenance.stored_table(store, "bookings"), maintenance.stored_table(store, "support_logs")]
        return [sorted(map(str, t.collect())) for t in tables]

    store = Store(spark, f"{run_dir(spark, 'test_reload')}/store")
    seen = []
    for _ in range(2):
        maintenance.historical_load(spark, sf001, store)
        maintenance.weekly_refresh(spark, store, *maintenance._batches(spark, sf001), "2024-12-30")
        seen.append(contents(store))
    assert seen[0] == seen[1]


def test_replaced_bookings_are_taken_out_without_a_shuffle(spark):
    stored = spark.range(1000).selectExpr("cast(id as string) as booking_id", "date'2024-12-30' as check_in_date")
    replaced = maintenance._replaced_bookings(stored, stored.where("booking_id in ('7', '8')").union(stored.limit(0)))
    assert sorted(r.booking_id for r in replaced.collect()) == ["7", "8"]
    left = stored.join(replaced.select("booking_id"), "booking_id", "left_anti")
    assert left.count() == 998
    assert "BroadcastHashJoin" in left._jdf.queryExecution().sparkPlan().toString()
