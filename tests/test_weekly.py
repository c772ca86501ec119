"""The week's run on the maintained store: quality gate, feature upkeep and target list."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from guestlapse import config
from guestlapse.plans import features, maintenance, maintenance_sql, weekly
from guestlapse.session import run_dir
from guestlapse.sources.store import Store
from guestlapse.sources.tables import read_table
from tests.helpers import assert_same_rows, data_dir, duck

MONDAY = dt.date.fromisoformat(maintenance.WEEK)


def loaded(spark, tables_dir):
    store = Store(spark, f"{run_dir(spark, 'test_weekly')}/store")
    maintenance.historical_load(spark, tables_dir, store)
    return store, [read_table(spark, tables_dir, f"{t}_batch") for t in ("customer", "booking")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gate_matches_sql(spark, folder):
    tables_dir = data_dir(folder)
    assert_same_rows(weekly.validated_weekly_refresh_job(spark, tables_dir), maintenance_sql.VALIDATED_WEEKLY_REFRESH_SQL, duck(tables_dir))


def test_gate_quarantines_with_reasons_and_only_once(spark, sf001):
    store, (signups, bookings) = loaded(spark, sf001)
    # Made-up sign-ups: too young, and of no known segment.
    young = signups.limit(1).withColumns({"signup_ref": F.lit("SU-1"), "age": F.lit(17)})
    signups = signups.union(young).union(young.withColumns({"signup_ref": F.lit("SU-2"), "job_category": F.lit("Business")}))
    batches = (signups, bookings)
    first = weekly.validated_weekly_refresh(store, *batches, maintenance.WEEK).collect()
    assert sorted(weekly.validated_weekly_refresh(store, *batches, maintenance.WEEK).collect()) == sorted(first)
    reasons = {r.signup_ref: r.reason for r in store.read(maintenance.SIGNUP_QUARANTINE).collect()}
    assert (reasons["SU-1"], reasons["SU-2"]) == ("age", "age,segment")
    assert store.read("quarantine").where("reason is null or reason = ''").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kept_features_equal_computed_ones(spark, folder):
    store, batches = loaded(spark, data_dir(folder))
    before = weekly.build_features(store, MONDAY).collect()
    state = lambda t: Counter(map(str, maintenance.stored_table(store, t).collect()))
    owner = lambda rows: {r.customer_id for r in rows}
    rows, guests = maintenance.stored_table(store, "bookings").collect(), owner(store.read("customers").collect())
    maintenance.weekly_refresh(spark, store, *batches, maintenance.WEEK)
    after, joined = maintenance.stored_table(store, "bookings").collect(), owner(store.read("customers").collect())
    got = weekly.upkeep_features(store, MONDAY, config.DEFAULT_AS_OF)
    kept = got.drop("has_changes").collect()
    full = features.rfm_features(store.read("customers"), maintenance.stored_table(store, "bookings"), config.DEFAULT_AS_OF)
    assert sorted(map(str, kept)) == sorted(map(str, full.collect()))
    old, new = Counter(rows), Counter(after)
    touched = {r.customer_id for r in (old - new) + (new - old)} | (joined - guests)
    assert {r.customer_id for r in got.where("has_changes").collect()} == touched & joined
    assert len(before) != len(kept) or touched
    assert sorted(map(str, weekly.upkeep_features(store, MONDAY, config.DEFAULT_AS_OF).collect())) == sorted(map(str, got.collect()))


def test_a_replaced_version_passes_a_booking_back(spark, sf001):
    """A booking moved to another guest and then deleted there counts for the first guest again."""
    store, (signups, bookings) = loaded(spark, sf001)
    guests = [r.customer_id for r in store.read("customers").select("customer_id").distinct().orderBy("customer_id").limit(2).collect()]
    old = config.DEFAULT_AS_OF - dt.timedelta(days=config.RETENTION_DAYS + 3)
    # Two made-up versions of one booking: the newer one has an expired check-in and another guest.
    row = maintenance.stored_table(store, "bookings").where(F.col("status") == config.COMPLETED).limit(1)
    version = lambda guest, day, hour: row.withColumns({
        "booking_id": F.lit("made-up"), "customer_id": F.lit(guest).cast("long"), "check_in_date": F.lit(day),
        "check_out_date": F.date_add(F.lit(day), 2), "updated_at": F.lit(dt.datetime(2024, 1, 1, hour)).cast("timestamp_ntz")})
    added = maintenance.with_month("bookings", version(guests[0], dt.date(2024, 12, 20), 1).union(version(guests[1], old, 2)))
    number = store.begin_update()
    months = {f"{maintenance.MONTH}={r[0]}" for r in added.select(maintenance.MONTH).collect()}
    stored = maintenance.with_month("bookings", maintenance.stored_table(store, "bookings", months)).unionByName(added)
    store.commit(number, "made-up", [], set(), {"bookings": store.stage_partitions("bookings", stored, number, maintenance.MONTH)})
    weekly.build_features(store, MONDAY)
    maintenance.weekly_refresh(spark, store, signups, bookings, maintenance.WEEK)
    got = weekly.upkeep_features(store, MONDAY, config.DEFAULT_AS_OF).drop("has_changes").collect()
    full = features.rfm_features(store.read("customers"), maintenance.stored_table(store, "bookings"), config.DEFAULT_AS_OF)
    assert sorted(map(str, got)) == sorted(map(str, full.collect()))


def test_target_list(spark, sf001, tmp_path):
    store, batches = loaded(spark, sf001)
    had = {r.customer_id for r in store.read("customers").collect()}
    maintenance.weekly_refresh(spark, store, *batches, maintenance.WEEK)
    rows = weekly.weekly_target_list(store, str(tmp_path / "first")).orderBy("risk_rank").collect()
    master = features.master_dataset(store.read("customers"), maintenance.stored_table(store, "bookings"))
    columns = ["customer_id", "job_category", "is_churned", "recency_days", "monetary_total_spent", "value_tier"]
    assert sorted(tuple(r)[:6] for r in rows) == sorted(map(tuple, master.select(columns).collect()))
    assert [r.risk_rank for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r.churn_probability, r.customer_id))
    assert sum(r.is_target for r in rows) == -(-len(rows) // 5) and rows[0].is_target
    now = {r.customer_id for r in store.read("customers").collect()}
    listed = {r.customer_id for r in rows}
    assert listed <= now and had - now and listed - had  # deleted guests are gone, this week's are there
    maintenance.weekly_refresh(spark, store, *batches, maintenance.WEEK)
    again = weekly.weekly_target_list(store, str(tmp_path / "second")).orderBy("risk_rank").collect()
    assert again == rows


def test_changes_are_compared_without_booking_ids(spark, sf001):
    store, batches = loaded(spark, sf001)
    before = Store(spark, store.root, until=store.version())
    maintenance.weekly_refresh(spark, store, *batches, maintenance.WEEK)
    changes = weekly.changed_bookings(before, store)
    assert dict(changes.dtypes) == {"customer_id": "bigint", "booking": "bigint"}
    old, new = ({tuple(r) for r in maintenance.stored_table(s, "bookings").collect()} for s in (before, store))
    assert {r.customer_id for r in changes.collect()} >= {r[1] for r in old ^ new}
