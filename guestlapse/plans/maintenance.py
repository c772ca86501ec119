"""Store maintenance jobs: the historical load, retention clean-up and the weekly refresh.

Each job stages its tables in a new store version and commits them with one
log append, so a stop at any point leaves the previous version intact and a
restart redoes the same deterministic work; a week already in the log is not
applied again.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse import config, schemas
from guestlapse.operators.ranking import checkpoint
from guestlapse.operators.versions import latest_per_key
from guestlapse.plans import batch, quality, retention
from guestlapse.session import run_dir
from guestlapse.sources.store import LOAD, Store
from guestlapse.sources.tables import check_schema, read_table

STORE_TABLES = ("customers", "bookings", "support_logs")
SIGNUP_QUARANTINE = "quarantined_signups"
QUARANTINE_SCHEMA = (
    "booking_id string, customer_id bigint, signup_ref string, check_in_date date, check_out_date date, "
    "amount_spent double, room_type string, booking_channel string, num_adults int, num_children int, "
    "special_requests string, status string, received_at timestamp_ntz, reason string"
)


class Interrupted(RuntimeError):
    """Raised by a refresh asked to stop after a given write, to rehearse restarts."""


MONTH = "_month"


def with_month(table: str, df: DataFrame) -> DataFrame:
    """Add the partition column: the month of check-in for bookings, of the contact for support logs."""
    source = F.col("check_in_date") if table == "bookings" else F.to_date("date")
    return df.withColumn(MONTH, F.date_format(source, "yyyy-MM"))


PARTITIONED = {"bookings": schemas.BOOKINGS, "support_logs": schemas.SUPPORT_LOGS}


def historical_load(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """Load the raw tables as they are into the store, replacing earlier contents; report rows stored.

    Bookings and support logs are stored by month, so retention and weekly
    merges later touch only the months they change.
    """
    for name in STORE_TABLES:
        check_schema(spark, tables_dir, name)  # reject before anything is written
    version = store.begin_update()
    report, parts = [], {}
    n = store.stage("customers", read_table(spark, tables_dir, "customers"), version)
    report.append(("customers", 0, n, n))
    for name in ("bookings", "support_logs"):
        written = store.stage_partitions(name, with_month(name, read_table(spark, tables_dir, name)), version, MONTH)
        # Months of an earlier load that the new data lacks are dropped.
        dropped = {p: None for p in store.partitions(name) if p not in written}
        parts[name] = {**written, **dropped}
        total = sum(written.values())
        report.append((name, 0, total, total))
    store.stage("quarantine", spark.createDataFrame([], QUARANTINE_SCHEMA), version)
    report.append(("quarantine", 0, 0, 0))
    store.commit(version, f"{LOAD}{version}", report, {"customers", "quarantine"}, parts)
    return spark.createDataFrame([(n, r) for n, _, _, r in report[:3]], "table_name string, row_count bigint")


def stored_table(store: Store, table: str, only: set[str] | None = None) -> DataFrame:
    """A store table with its declared columns, optionally only some of its months."""
    if table in PARTITIONED:
        return store.read(table, PARTITIONED[table], only)
    return store.read(table)


def _month_of(d) -> str:
    return f"{MONTH}={d.year:04d}-{d.month:02d}"


class _Retained:
    """What retention leaves of the partitioned tables, with the partitions it rewrites or drops."""

    def __init__(self, store: Store, as_of):
        import datetime as dt

        as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
        self.as_of = as_of
        self.cutoff = as_of - dt.timedelta(days=config.RETENTION_DAYS)
        self.boundary = _month_of(self.cutoff)
        self.store = store

    def expired(self, table: str) -> set[str]:
        return {p for p in self.store.partitions(table) if p < self.boundary}

    def kept(self, table: str) -> DataFrame:
        live = set(self.store.partitions(table)) - self.expired(table)
        df = stored_table(self.store, table, live)
        if table == "bookings":
            return retention.kept_bookings(df, self.as_of)
        return retention.kept_logs(df, self.as_of)


def _prune_logs(kept_logs: DataFrame, pruned: DataFrame) -> set[str]:
    """The log months holding logs of pruned customers (one row per month comes back)."""
    doomed = kept_logs.join(pruned, "customer_id", "left_semi")
    months = {f"{MONTH}={r[MONTH]}" for r in with_month("support_logs", doomed).select(MONTH).distinct().collect()}
    return months


def retention_cleanup(spark: SparkSession, store: Store, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Apply retention as one store version; report deleted and remaining rows per table.

    Months wholly before the cutoff are dropped without reading them; only the
    cutoff month and the log months of pruned customers are rewritten.
    """
    label = f"retention:{as_of}"
    version = store.begin_update()
    plan = _Retained(store, as_of)
    prev = {t: store.rows(t) for t in STORE_TABLES}
    customers = store.read("customers")
    kept_b = plan.kept("bookings")
    pruned = checkpoint(customers.select("customer_id").distinct().join(kept_b.select("customer_id").distinct(), "customer_id", "left_anti"))
    kept_c = customers.join(pruned, "customer_id", "left_anti")
    kept_s = plan.kept("support_logs")
    parts = {}
    # Bookings: drop expired months, rewrite the cutoff month if it holds expired rows.
    b_parts = {p: None for p in plan.expired("bookings")}
    if plan.boundary in store.partitions("bookings"):
        b_parts.update(store.stage_partitions("bookings", with_month("bookings", retention.kept_bookings(stored_table(store, "bookings", {plan.boundary}), plan.as_of)), version, MONTH))
        if plan.boundary not in b_parts:
            b_parts[plan.boundary] = None
    parts["bookings"] = b_parts
    # Logs: drop expired months; rewrite the cutoff month and months with logs of pruned customers.
    s_parts = {p: None for p in plan.expired("support_logs")}
    redo = _prune_logs(kept_s, pruned) | ({plan.boundary} & set(store.partitions("support_logs")))
    if redo:
        rewritten = kept_s.join(pruned, "customer_id", "left_anti")
        rewritten = with_month("support_logs", rewritten).where(F.concat(F.lit(f"{MONTH}="), F.col(MONTH)).isin(*redo))
        written = store.stage_partitions("support_logs", rewritten, version, MONTH)
        s_parts.update(written)
        s_parts.update({p: None for p in redo if p not in written})
    parts["support_logs"] = s_parts
    n_c = store.stage("customers", kept_c, version)

    def remaining(table: str, changed: dict[str, int | None]) -> int:
        untouched = {p: n for p, (_, n) in store.partitions(table).items() if p not in changed}
        return sum(untouched.values()) + sum(n for n in changed.values() if n)

    n_b, n_s = remaining("bookings", b_parts), remaining("support_logs", s_parts)
    report = [
        ("customers", prev["customers"] - n_c, 0, n_c),
        ("bookings", prev["bookings"] - n_b, 0, n_b),
        ("support_logs", prev["support_logs"] - n_s, 0, n_s),
    ]
    store.commit(version, label, report, {"customers"}, parts)
    return spark.createDataFrame([(t, d, r) for t, d, _, r in report], "table_name string, deleted_rows bigint, remaining_rows bigint")


def _guest_resolution(customers_after: DataFrame, new_keys: DataFrame, booking_batch: DataFrame) -> DataFrame:
    """Distinct batch rows with ids assigned, the resolved guest id and whether that guest exists."""
    rows = batch.assign_booking_ids(booking_batch).drop("id_assigned")
    keys = new_keys.select("signup_ref", F.col("customer_id").alias("_signup_id"))
    known = checkpoint(customers_after.select(F.col("customer_id").alias("_guest")).distinct()).withColumn("_exists", F.lit(True))
    resolved = rows.join(keys, "signup_ref", "left").withColumn("_guest", F.coalesce(F.col("customer_id"), F.col("_signup_id")))
    return resolved.join(known, "_guest", "left")


def _replaced_bookings(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """booking_id and check_in_date of the stored rows that a week's bookings replace.

    They are few, and written down Spark knows it: taking them out of the stored
    rows then needs no shuffle of the whole table.
    """
    spark = stored.sparkSession
    found = stored.select("booking_id", "check_in_date").join(accepted.select("booking_id"), "booking_id", "left_semi")
    path = run_dir(spark, "replaced_bookings")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def weekly_refresh(
    spark: SparkSession,
    store: Store,
    customer_batch: DataFrame,
    booking_batch: DataFrame,
    week: str,
    as_of=config.DEFAULT_AS_OF,
    stop_after: str | None = None,
    refused: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Retention, then merge the week's sign-ups and bookings; one store version per week.

    Only the booking months that retention cuts or the week's bookings touch
    (including months that held a re-sent booking's stored version) are
    rewritten.  A week already committed returns its recorded report.
    ``stop_after`` names a write after which the run stops, to rehearse restarts.
    ``refused`` holds sign-ups and bookings, with reasons, that a check kept out of the
    batches; they go to quarantine in the same version.
    """
    label = f"week:{week}"
    if store.applied(label) is not None:
        return store.report(label)
    version = store.begin_update()
    plan = _Retained(store, as_of)
    prev_n = {t: store.rows(t) for t in (*STORE_TABLES, "quarantine")}
    prev_customers = store.read("customers")
    kept_b = plan.kept("bookings")
    # The pruned ids and the resolved batch rows feed several tables: materialise each once.
    pruned = checkpoint(prev_customers.select("customer_id").distinct().join(kept_b.select("customer_id").distinct(), "customer_id", "left_anti"))
    kept_c = prev_customers.join(pruned, "customer_id", "left_anti")
    kept_s = plan.kept("support_logs")
    new_keys = batch.assign_customer_keys(prev_customers, customer_batch)
    new_customers = new_keys.select(*[f.name for f in schemas.CUSTOMERS.fields])
    customers_after = kept_c.unionByName(new_customers)

    resolved = checkpoint(_guest_resolution(customers_after, new_keys, booking_batch))
    rejected = resolved.where(F.col("_exists").isNull()).select(
        *[c for c in QUARANTINE_SCHEMA_COLUMNS if c != "reason"],
        F.when(F.col("_guest").isNull(), "no_guest").otherwise("unknown_guest").alias("reason"),
    )
    accepted_rows = resolved.where(F.col("_exists")).withColumn("customer_id", F.col("_guest"))
    accepted = checkpoint(latest_per_key(batch.batch_as_versions(accepted_rows), ["booking_id"], batch.newest_first()))

    # Booking months to rewrite: the cutoff month, the months of the week's bookings and of the versions they replace.
    replaced = _replaced_bookings(kept_b, accepted)
    touched = {
        f"{MONTH}={r[MONTH]}"
        for r in with_month("bookings", replaced.select("check_in_date")).unionByName(with_month("bookings", accepted.select("check_in_date")))
        .select(MONTH).distinct().collect()
    }
    b_live = set(store.partitions("bookings"))
    redo_b = touched | ({plan.boundary} & b_live)
    # Stored rows of the months to rebuild, after retention (expired months contribute none).
    keep_from = (redo_b & b_live) - plan.expired("bookings")
    old_rows = (
        retention.kept_bookings(stored_table(store, "bookings", keep_from), plan.as_of)
        if keep_from
        else spark.createDataFrame([], schemas.BOOKINGS)
    )
    # The week's bookings are merged after retention, so they stay whatever their check-in month.
    rebuilt = old_rows.join(replaced.select("booking_id").distinct(), "booking_id", "left_anti").unionByName(accepted)
    rebuilt = with_month("bookings", rebuilt).where(F.concat(F.lit(f"{MONTH}="), F.col(MONTH)).isin(*redo_b))
    if refused:
        rejected = rejected.unionByName(refused[1])
    quarantine_after = store.read("quarantine").unionByName(rejected)

    def stop(name: str) -> None:
        if stop_after == name:
            raise Interrupted(f"stopped after writing {name} of version {version}")

    n_c = store.stage("customers", customers_after, version)
    stop("customers")
    b_written = store.stage_partitions("bookings", rebuilt, version, MONTH) if redo_b else {}
    b_parts = {p: None for p in plan.expired("bookings")}
    b_parts.update(b_written)
    b_parts.update({p: None for p in redo_b if p not in b_written and p in b_live})
    stop("bookings")
    s_parts = {p: None for p in plan.expired("support_logs")}
    redo_s = _prune_logs(kept_s, pruned) | ({plan.boundary} & set(store.partitions("support_logs")))
    if redo_s:
        rewritten = with_month("support_logs", kept_s.join(pruned, "customer_id", "left_anti"))
        rewritten = rewritten.where(F.concat(F.lit(f"{MONTH}="), F.col(MONTH)).isin(*redo_s))
        s_written = store.stage_partitions("support_logs", rewritten, version, MONTH)
        s_parts.update(s_written)
        s_parts.update({p: None for p in redo_s if p not in s_written})
    stop("support_logs")
    n_q = store.stage("quarantine", quarantine_after, version)
    stop("quarantine")
    extra = []
    if refused:
        had = store.rows(SIGNUP_QUARANTINE)
        signups = store.read(SIGNUP_QUARANTINE).unionByName(refused[0]) if store.has(SIGNUP_QUARANTINE) else refused[0]
        n = store.stage(SIGNUP_QUARANTINE, signups, version)
        extra = [(SIGNUP_QUARANTINE, 0, n - had, n)]

    def remaining(table: str, changed: dict[str, int | None]) -> int:
        untouched = {p: n for p, (_, n) in store.partitions(table).items() if p not in changed}
        return sum(untouched.values()) + sum(n for n in changed.values() if n)

    n_b, n_s = remaining("bookings", b_parts), remaining("support_logs", s_parts)
    added_c = new_customers.count()
    added_b = accepted.count()
    added_q = n_q - prev_n["quarantine"]
    report = [
        ("customers", prev_n["customers"] + added_c - n_c, added_c, n_c),
        ("bookings", prev_n["bookings"] + added_b - n_b, added_b, n_b),
        ("support_logs", prev_n["support_logs"] - n_s, 0, n_s),
        ("quarantine", 0, added_q, n_q),
        *extra,
    ]
    store.commit(version, label, report, {"customers", "quarantine", *(e[0] for e in extra)}, {"bookings": b_parts, "support_logs": s_parts})
    return store.report(label)


QUARANTINE_SCHEMA_COLUMNS = [c.split()[0] for c in QUARANTINE_SCHEMA.split(", ")]


def store_quality_audit(store: Store) -> DataFrame:
    """The validation rules of the raw tables, applied to the store's tables as they stand."""
    audit = quality.quality_audit(*[stored_table(store, t) for t in STORE_TABLES])
    rows = store.spark.createDataFrame([(t, store.rows(t)) for t in STORE_TABLES], "table_name string, table_rows bigint")
    return audit.join(F.broadcast(rows), "table_name").select(
        "table_name", "rule_name", "rule_order", "table_rows", "failed_rows", "is_first_failure"
    )


def kept_states(store: Store) -> DataFrame:
    """Rows of every store table in the current state and, if there is one, the state before it, counted from the files."""
    states = zip(("current", "previous"), reversed(store.states()))
    counts = [
        stored_table(Store(store.spark, store.root, until=version), table)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(state).alias("state"), F.lit(table).alias("table_name"), "row_count")
        for state, version in states
        for table in STORE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


# --- jobs ------------------------------------------------------------------------------------


def _fresh_store(spark: SparkSession, job: str) -> Store:
    return Store(spark, f"{run_dir(spark, job)}/store")


def historical_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return historical_load(spark, tables_dir, _fresh_store(spark, "historical_load"))


def retention_cleanup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _fresh_store(spark, "retention_cleanup")
    historical_load(spark, tables_dir, store)
    return retention_cleanup(spark, store)


def _batches(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "customer_batch"), read_table(spark, tables_dir, "booking_batch")


WEEK = "2024-12-30"


def weekly_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _fresh_store(spark, "weekly_refresh")
    historical_load(spark, tables_dir, store)
    return weekly_refresh(spark, store, *_batches(spark, tables_dir), WEEK)


def store_cleanup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, reload and refresh a store, then remove what its last two states do not need."""
    store = _fresh_store(spark, "store_cleanup")
    historical_load(spark, tables_dir, store)
    historical_load(spark, tables_dir, store)
    weekly_refresh(spark, store, *_batches(spark, tables_dir), WEEK)
    removed = store.clean_up(keep=2)
    logging.getLogger(__name__).info("store clean-up removed %d files, %d bytes", removed.files, removed.bytes)
    return kept_states(store)


def store_quality_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the store after the week's merge, so that bad values of the batch show up."""
    store = _fresh_store(spark, "store_quality_audit")
    historical_load(spark, tables_dir, store)
    weekly_refresh(spark, store, *_batches(spark, tables_dir), WEEK)
    return store_quality_audit(store)


def weekly_refresh_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the refresh after its bookings write, restart it, then run the finished week again."""
    store = _fresh_store(spark, "weekly_refresh_restart")
    historical_load(spark, tables_dir, store)
    cb, bb = _batches(spark, tables_dir)
    try:
        weekly_refresh(spark, store, cb, bb, WEEK, stop_after="bookings")
    except Interrupted:
        pass
    weekly_refresh(spark, store, cb, bb, WEEK)
    return weekly_refresh(spark, store, cb, bb, WEEK)
