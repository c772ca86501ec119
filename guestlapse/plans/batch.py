"""The weekly batch: new customer keys, booking ids, guest resolution, upserts and re-sent changes.

Keys and ids never depend on row order or partitioning: customer ids come from
a distributed rank of the sign-up reference, and missing booking ids are UUIDs
hashed from the row's own content, so a rerun assigns the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse import schemas
from guestlapse.functions.hashing import uuid_from
from guestlapse.operators.ranking import checkpoint, with_position
from guestlapse.operators.versions import current_bookings, latest_per_key
from guestlapse.session import run_dir
from guestlapse.sources.store import Store
from guestlapse.sources.tables import read_table

BATCH_BODY = [c for c in schemas.BOOKING_COLUMNS if c not in ("booking_id", "customer_id", "updated_at")]


def latest_signups(customer_batch: DataFrame) -> DataFrame:
    """One row per signup_ref: the latest received_at (rows equal in both are copies)."""
    return latest_per_key(customer_batch, ["signup_ref"], [F.col("received_at").desc()])


def assign_customer_keys(customers: DataFrame, customer_batch: DataFrame) -> DataFrame:
    """New ids: largest stored customer_id + rank of signup_ref in byte order (1, 2, ...)."""
    signups = latest_signups(customer_batch)
    ranked = with_position(signups, [F.col("signup_ref").asc()], name="_rank")
    top = customers.select(F.coalesce(F.max("customer_id"), F.lit(0))).scalar()
    return ranked.select("signup_ref", (top + F.col("_rank")).alias("customer_id"), "join_date", "age", "job_category")


def assign_booking_ids(booking_batch: DataFrame) -> DataFrame:
    """Distinct batch rows; rows without booking_id get a UUID hashed from their content."""
    rows = booking_batch.dropDuplicates()
    new_id = uuid_from(*rows.columns)
    return rows.select(
        F.coalesce(F.col("booking_id"), new_id).alias("booking_id"),
        *[c for c in rows.columns if c != "booking_id"],
        F.col("booking_id").isNull().alias("id_assigned"),
    )


def resolve_batch_guests(customers: DataFrame, customer_batch: DataFrame, booking_batch: DataFrame) -> DataFrame:
    """Attach a customer id to every distinct batch booking, via the sign-up reference for new guests."""
    # Stored once, so that the join's sides are plain shuffles whose hot guest Spark can split.
    known = checkpoint(customers.select("customer_id").distinct()).withColumn("_stored", F.lit(True))
    keys = assign_customer_keys(customers, customer_batch).select("signup_ref", F.col("customer_id").alias("_new_id"))
    rows = booking_batch.dropDuplicates().join(known, "customer_id", "left").join(keys, "signup_ref", "left")
    cid, ref = F.col("customer_id"), F.col("signup_ref")
    resolution = (
        F.when(cid.isNotNull() & F.col("_stored").isNotNull(), "stored")
        .when(cid.isNotNull(), "unknown_customer")
        .when(ref.isNotNull() & F.col("_new_id").isNotNull(), "signup")
        .when(ref.isNotNull(), "unknown_signup")
        .otherwise("no_guest")
    )
    resolved = F.when(resolution == "stored", cid).when(resolution == "signup", F.col("_new_id"))
    return rows.select(
        "booking_id",
        "received_at",
        cid.alias("given_customer_id"),
        "signup_ref",
        resolution.alias("resolution"),
        resolved.cast("long").alias("resolved_customer_id"),
    )


def newest_first() -> list[Column]:
    """Version order: latest updated_at, then larger amount_spent, then larger status (nulls lowest)."""
    return [F.col("updated_at").desc(), F.col("amount_spent").desc_nulls_last(), F.col("status").desc_nulls_last()]


def batch_as_versions(booking_batch: DataFrame) -> DataFrame:
    """Batch rows as booking versions: received_at becomes updated_at, signup_ref is dropped."""
    return booking_batch.select(*[F.col(c) for c in schemas.BOOKING_COLUMNS if c != "updated_at"], F.col("received_at").alias("updated_at"))


def booking_upsert(bookings: DataFrame, booking_batch: DataFrame) -> DataFrame:
    """Current bookings after merging batch rows that carry a booking id and a customer id."""
    incoming = batch_as_versions(booking_batch.where(F.col("booking_id").isNotNull() & F.col("customer_id").isNotNull()))
    candidates = bookings.select(*schemas.BOOKING_COLUMNS).unionByName(incoming)
    return latest_per_key(candidates, ["booking_id"], newest_first())


def replace_bookings(store: Store, bookings: DataFrame, label: str) -> DataFrame:
    """Commit ``bookings`` as the store's table; readers see the old one until then."""
    version, before = store.begin_update(), store.rows("bookings")
    rows = store.stage("bookings", bookings, version)
    store.commit(version, label, [("bookings", before, rows, rows)], {"bookings"})
    return store.read("bookings")


def resent_booking_changes(bookings: DataFrame, booking_batch: DataFrame) -> DataFrame:
    """What each re-sent batch booking changes against the stored current version."""
    stored = current_bookings(bookings)
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in schemas.BOOKING_COLUMNS])
    rows = booking_batch.dropDuplicates().join(s, F.col("booking_id") == F.col("s_booking_id"))
    compared = [c for c in schemas.BOOKING_COLUMNS if c not in ("booking_id", "updated_at")]
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in compared]), lambda x: x.isNotNull()
    )
    return rows.select(
        "booking_id",
        "received_at",
        changed.alias("changed_columns"),
        F.col("s_status").alias("stored_status"),
        F.col("status").alias("batch_status"),
        (F.col("amount_spent") - F.col("s_amount_spent")).alias("amount_change"),
    )


# --- jobs ------------------------------------------------------------------------------------


def assign_customer_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assign_customer_keys(read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "customer_batch"))


def assign_booking_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = assign_booking_ids(read_table(spark, tables_dir, "booking_batch"))
    return out.select(
        "booking_id", "customer_id", "signup_ref", "check_in_date", "check_out_date", "amount_spent", "status", "received_at", "id_assigned"
    )


def resolve_batch_guests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_batch_guests(*[read_table(spark, tables_dir, t) for t in ("customers", "customer_batch", "booking_batch")])


def booking_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the bookings into a store, merge the batch and put the merged table in their place."""
    store = Store(spark, f"{run_dir(spark, 'booking_upsert')}/store")
    replace_bookings(store, read_table(spark, tables_dir, "bookings"), "load:bookings")
    return replace_bookings(store, booking_upsert(store.read("bookings"), read_table(spark, tables_dir, "booking_batch")), "upsert")


def resent_booking_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_booking_changes(read_table(spark, tables_dir, "bookings"), read_table(spark, tables_dir, "booking_batch"))
