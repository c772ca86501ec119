"""What a week's run does beyond merging the new rows: check them, keep features current, and say whom to target.

All of it works on the maintained store, so the week's guests and bookings count and
guests deleted by retention don't.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse import config, schemas
from guestlapse.functions.values import failed_rules, not_in, outside
from guestlapse.operators.ranking import checkpoint, with_position
from guestlapse.plans import features, training
from guestlapse.plans.maintenance import (
    QUARANTINE_SCHEMA_COLUMNS,
    WEEK,
    historical_load,
    stored_table,
    weekly_refresh,
)
from guestlapse.plans.quality import batch_booking_checks
from guestlapse.session import run_dir
from guestlapse.sources.store import Store
from guestlapse.sources.tables import read_table

TARGETED_PART = 5  # one in five customers
FEATURES = "features"


# --- target list ------------------------------------------------------------------------------


def weekly_target_list(store: Store, folder: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Retrain on the store as it stands and rank its labelled customers by churn risk.

    The riskiest fifth are targets.  The list is written to ``folder``/target_list, the
    model and its category codes beside it.
    """
    spark = store.spark
    master, _, inputs, _ = training.model_ready(spark, store.read("customers"), stored_table(store, "bookings"), folder, as_of)
    training.train_and_evaluate(spark, inputs, folder)
    scored = master.join(training.score_customers(spark, master, folder).drop("predicted_churn"), "customer_id")
    ranked = with_position(scored, [F.col("churn_probability").desc(), F.col("customer_id")], name="risk_rank")
    targets = F.ceil(master.select(F.count(F.lit(1))).scalar() / TARGETED_PART)
    columns = ["customer_id", "job_category", "is_churned", "recency_days", "monetary_total_spent", "value_tier", "churn_probability", "risk_rank"]
    ranked.select(*columns, (F.col("risk_rank") <= targets).alias("is_target")).write.parquet(f"{folder}/target_list")
    return spark.read.parquet(f"{folder}/target_list")


# --- quality gate -----------------------------------------------------------------------------


def checked_signups(customer_batch: DataFrame) -> DataFrame:
    """Distinct sign-ups with ``reasons``, the rules that they break."""
    age = F.col("age").isNull() | outside(F.col("age"), *config.AGE_RANGE)
    segment = F.col("job_category").isNull() | not_in(F.col("job_category"), config.SEGMENTS)
    return customer_batch.dropDuplicates().withColumn("reasons", failed_rules([("age", age), ("segment", segment)]))


def checked_bookings(booking_batch: DataFrame) -> DataFrame:
    """Distinct incoming bookings with ``reasons``; who the guest is, the merge decides."""
    return booking_batch.dropDuplicates().withColumn("reasons", failed_rules(batch_booking_checks(F.lit(False))))


def validated_weekly_refresh(
    store: Store, customer_batch: DataFrame, booking_batch: DataFrame, week: str, as_of: dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """The weekly refresh behind a gate: only rows that keep the rules reach the store.

    A sign-up's or booking's latest passing row counts, and a failing one replaces nothing.
    Failing rows are quarantined with their reasons in the same store version, so a stop
    never leaves the one without the other.
    """
    signups, bookings = checkpoint(checked_signups(customer_batch)), checkpoint(checked_bookings(booking_batch))
    passes, fails, reason = F.size("reasons") == 0, F.size("reasons") > 0, F.array_join("reasons", ",").alias("reason")
    refused = (
        signups.where(fails).select(*customer_batch.columns, reason),
        bookings.where(fails).select(*[c for c in QUARANTINE_SCHEMA_COLUMNS if c != "reason"], reason),
    )
    report = weekly_refresh(
        store.spark, store, signups.where(passes).drop("reasons"), bookings.where(passes).drop("reasons"), week, as_of, refused=refused
    )
    return report.withColumn("table_name", F.when(F.col("table_name") == "quarantine", "quarantined_bookings").otherwise(F.col("table_name")))


# --- feature upkeep ---------------------------------------------------------------------------


def _write_features(store: Store, rows: DataFrame, as_of: dt.date) -> DataFrame:
    version = store.begin_update()
    before, n = store.rows(FEATURES), store.stage(FEATURES, rows, version)
    store.commit(version, f"{FEATURES}:{as_of}", [(FEATURES, before, n, n)], {FEATURES})
    return store.read(FEATURES)


def build_features(store: Store, as_of: dt.date) -> DataFrame:
    """Compute the features of all stored customers and keep them in the store."""
    rows = features.rfm_features(store.read("customers"), stored_table(store, "bookings"), as_of)
    return _write_features(store, rows.withColumn("has_changes", F.lit(True)), as_of)


def changed_bookings(before: Store, after: Store) -> DataFrame:
    """customer_id and ``booking`` of the rows that one state of the store has and the other lacks.

    Only months whose files differ are read.  ``booking`` is a hash of the booking_id, a
    fraction of its size.
    """
    old, new = before.partitions("bookings"), after.partitions("bookings")
    months = {m for m in old.keys() | new.keys() if old.get(m) != new.get(m)}

    def counted(store: Store, sign: int) -> DataFrame:
        rows = stored_table(store, "bookings", months)
        return rows.select("customer_id", F.xxhash64("booking_id").alias("booking"), F.xxhash64(*schemas.BOOKING_COLUMNS).alias("row"), F.lit(sign).alias("n"))

    both = counted(before, -1).unionByName(counted(after, 1))
    return both.groupBy("customer_id", "booking", "row").agg(F.sum("n").alias("n")).where("n <> 0").select("customer_id", "booking").distinct()


def upkeep_features(store: Store, since: dt.date, as_of: dt.date) -> DataFrame:
    """Bring the features table from ``since`` to ``as_of``, recomputing only customers whom changes reached.

    These are customers with new or deleted booking rows, new customers, and those who have
    another version of such a booking, which may now be the current one.  For all others
    only the days since their last booking move on.  A date already reached is not done again.
    """
    label = f"{FEATURES}:{as_of}"
    if store.applied(label) is not None:
        return store.read(FEATURES)
    before = Store(store.spark, store.root, until=store.version(f"{FEATURES}:{since}"))
    customers, bookings = store.read("customers"), stored_table(store, "bookings").withColumn("booking", F.xxhash64("booking_id"))
    changes = checkpoint(changed_bookings(before, store))
    joined = customers.select("customer_id").distinct().join(before.read("customers"), "customer_id", "left_anti")
    changed = checkpoint(changes.select("customer_id").union(joined).distinct())
    affected = bookings.join(changes.select("booking").distinct(), "booking", "left_semi").select("customer_id")
    redo = checkpoint(changed.union(affected).distinct())

    # All versions of these customers' bookings count, whoever has them.  Bookings with the
    # hash of another one come along too and change nothing.
    theirs = bookings.join(redo, "customer_id", "left_semi").select("booking").distinct()
    versions = bookings.join(theirs, "booking", "left_semi").drop("booking")
    fresh = features.rfm_features(customers.join(redo, "customer_id", "left_semi"), versions, as_of)
    moved = F.when(F.col("recency_days") == config.NO_BOOKING_RECENCY, F.col("recency_days")).otherwise(F.col("recency_days") + (as_of - since).days)
    same = before.read(FEATURES).drop("has_changes").join(redo, "customer_id", "left_anti").join(customers, "customer_id", "left_semi")
    rows = fresh.unionByName(same.withColumn("recency_days", moved.cast("int")))
    marked = rows.join(changed.withColumn("_changed", F.lit(True)), "customer_id", "left")
    return _write_features(store, marked.select(*schemas.RFM_COLUMNS, F.col("_changed").isNotNull().alias("has_changes")), as_of)


# --- jobs -------------------------------------------------------------------------------------


def _loaded(spark: SparkSession, tables_dir: str, folder: str) -> tuple[Store, DataFrame, DataFrame]:
    store = Store(spark, f"{folder}/store")
    historical_load(spark, tables_dir, store)
    return store, read_table(spark, tables_dir, "customer_batch"), read_table(spark, tables_dir, "booking_batch")


def weekly_target_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_dir(spark, "weekly_target_list")
    store, *batches = _loaded(spark, tables_dir, folder)
    weekly_refresh(spark, store, *batches, WEEK)
    return weekly_target_list(store, folder)


def validated_weekly_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, *batches = _loaded(spark, tables_dir, run_dir(spark, "validated_weekly_refresh"))
    return validated_weekly_refresh(store, *batches, WEEK)


def weekly_feature_upkeep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, *batches = _loaded(spark, tables_dir, run_dir(spark, "weekly_feature_upkeep"))
    monday = dt.date.fromisoformat(WEEK)
    build_features(store, monday)
    weekly_refresh(spark, store, *batches, WEEK)
    return upkeep_features(store, monday, config.DEFAULT_AS_OF)
