"""RFM features, churn labels, value tiers and the modelling (master) table.

Everything per customer comes from ONE aggregation of the current bookings by
customer_id: recency, frequencies, spend, nights and the latest completed stay.
Partial aggregation collapses a hot customer on the map side, and the join to
customers meets two sides that are both already partitioned by customer_id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestlapse import config, schemas
from guestlapse.functions.values import ratio, ratio_or_zero
from guestlapse.operators.ranking import exact_quantiles
from guestlapse.operators.versions import current_bookings, current_customers
from guestlapse.sources.tables import read_table

STAT_BOOKING_COLUMNS = ["customer_id", "check_in_date", "check_out_date", "amount_spent", "status"]


def date_lit(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def midnight_after(as_of: dt.date | str) -> Column:
    """as_of + 1 day at 00:00, as a timestamp without time zone."""
    return F.date_add(date_lit(as_of), 1).cast("timestamp_ntz")


def segment_threshold(segment: Column) -> Column:
    """Churn threshold of a segment; null for anything but the three exact segment names."""
    expr = None
    for name, days in config.CHURN_THRESHOLD_DAYS.items():
        expr = (F.when(segment == name, F.lit(days)) if expr is None else expr.when(segment == name, F.lit(days)))
    return expr.cast("int")


AMOUNT = "decimal(28,10)"


def customer_booking_stats(bookings_current: DataFrame, *more: Column) -> DataFrame:
    """One row per customer_id of the bookings: every per-customer aggregate the features and labels need, and ``more``."""
    status = F.col("status")
    done = status == config.COMPLETED
    nights = F.datediff("check_out_date", "check_in_date")
    spent = F.when(done, F.col("amount_spent"))
    # Decimals keep the amounts as stored, and their total does not depend on summation order.
    return bookings_current.groupBy("customer_id").agg(
        F.max("check_in_date").alias("last_check_in"),
        F.max(F.when(done, F.col("check_in_date"))).alias("last_completed_check_in"),
        F.count(F.lit(1)).alias("booking_rows"),
        F.count_if(done).alias("completed"),
        F.count_if(status == config.CANCELLED).alias("cancelled"),
        F.count_if(status == config.NO_SHOW).alias("no_show"),
        F.sum(spent.cast(AMOUNT)).cast(AMOUNT).alias("spent_total"),
        F.count(spent).alias("spent_rows"),
        F.max(spent).alias("spent_max"),
        F.sum(F.when(done, nights)).alias("nights"),
        *more,
    )


def customer_profile(customers: DataFrame, bookings: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Current customers left-joined to their booking aggregates, with every RFM column and the label inputs."""
    cust = current_customers(customers).select("customer_id", "join_date", "job_category", "age")
    stats = customer_booking_stats(current_bookings(bookings, STAT_BOOKING_COLUMNS))
    joined = cust.join(stats, "customer_id", "left")
    return with_rfm_columns(joined, as_of)


def with_rfm_columns(joined: DataFrame, as_of, keep: Sequence[str] = ()) -> DataFrame:
    """RFM columns from the booking aggregates; ``as_of`` is a date or a date column, and ``keep`` names columns to pass on."""
    completed = F.coalesce(F.col("completed"), F.lit(0)).cast("long")
    cancelled = F.coalesce(F.col("cancelled"), F.lit(0)).cast("long")
    no_show = F.coalesce(F.col("no_show"), F.lit(0)).cast("long")
    total_spent = F.coalesce(F.col("spent_total").cast("double"), F.lit(0.0))
    total_nights = F.coalesce(F.col("nights"), F.lit(0)).cast("long")
    eps = F.lit(config.RATE_EPSILON)
    return joined.select(
        "customer_id",
        "join_date",
        "job_category",
        "age",
        F.coalesce(F.datediff(date_lit(as_of), F.col("last_check_in")), F.lit(config.NO_BOOKING_RECENCY))
        .cast("int")
        .alias("recency_days"),
        completed.alias("frequency_total_bookings"),
        cancelled.alias("frequency_cancelled_bookings"),
        no_show.alias("frequency_noshow_bookings"),
        total_spent.alias("monetary_total_spent"),
        ratio_or_zero(F.col("spent_total"), F.col("spent_rows")).alias("monetary_avg_per_booking"),
        F.coalesce(F.col("spent_max"), F.lit(0.0)).alias("monetary_max_booking"),
        total_nights.alias("total_nights_stayed"),
        ratio_or_zero(F.col("nights"), F.col("completed")).alias("avg_nights_per_stay"),
        (cancelled / (completed + cancelled + no_show + eps)).alias("cancellation_rate"),
        (total_spent / (total_nights + eps)).alias("monetary_avg_per_night"),
        (completed / F.lit(float(config.HISTORY_YEARS))).alias("frequency_bookings_per_year"),
        F.col("last_completed_check_in"),
        F.col("completed").alias("_completed_raw"),
        *keep,
    )


def rfm_features(customers: DataFrame, bookings: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency, monetary and stay features for every customer, as of a date."""
    return customer_profile(customers, bookings, as_of).select(*schemas.RFM_COLUMNS)


def labels_from_profile(profile: DataFrame, as_of) -> DataFrame:
    thr = segment_threshold(F.col("job_category"))
    days = F.datediff(date_lit(as_of), F.col("last_completed_check_in"))
    return (
        profile.where(F.col("last_completed_check_in").isNotNull() & thr.isNotNull())
        .withColumn("churn_threshold", thr)
        .withColumn("last_booking_date", F.col("last_completed_check_in"))
        .withColumn("days_since_last_booking", days.cast("int"))
        .withColumn("is_churned", (days > F.col("churn_threshold")).cast("int"))
    )


def churn_labels(customers: DataFrame, bookings: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Customers with a completed stay and a valid segment, churned when days since that stay exceed the threshold."""
    return labels_from_profile(customer_profile(customers, bookings, as_of), as_of).select(*schemas.LABEL_COLUMNS)


def last_completed_booking(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Latest completed check-in and number of completed stays per known customer."""
    cust = customers.select("customer_id")
    done = current_bookings(bookings, ["customer_id", "check_in_date", "status"]).where(
        F.col("status") == config.COMPLETED
    )
    agg = done.groupBy("customer_id").agg(
        F.max("check_in_date").alias("last_booking_date"), F.count(F.lit(1)).alias("completed_stays")
    )
    return agg.join(cust, "customer_id", "left_semi")


def off_season_guests(customers: DataFrame, bookings: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Churned guests, and whether they came back from an absence at least as long before.

    Stays are first reduced to distinct dates, so a guest's ordered history is bounded by
    the calendar.
    """
    churned = churn_labels(customers, bookings, as_of).where("is_churned = 1")
    done = current_bookings(bookings, ["customer_id", "check_in_date", "status"]).where(F.col("status") == config.COMPLETED)
    dates = done.where(F.col("check_in_date").isNotNull()).select("customer_id", "check_in_date").distinct()
    before = F.lag("check_in_date").over(Window.partitionBy("customer_id").orderBy("check_in_date"))
    gaps = dates.withColumn("_gap", F.datediff("check_in_date", before)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("stay_dates"), F.max("_gap").alias("longest_return_gap")
    )
    seasonal = F.coalesce(F.col("longest_return_gap") >= F.col("days_since_last_booking"), F.lit(False))
    return churned.join(gaps, "customer_id").select(
        "customer_id", "job_category", "days_since_last_booking", "stay_dates", "longest_return_gap", seasonal.alias("is_seasonal")
    )


def tier_edges(labelled: DataFrame) -> DataFrame:
    """Quartile edges of monetary_total_spent over the given labelled customers (one row)."""
    q = exact_quantiles(labelled, "monetary_total_spent", [0.25, 0.5, 0.75])
    return q.select(
        F.col("n").alias("customers"), F.col("q_0").alias("edge_1"), F.col("q_1").alias("edge_2"), F.col("q_2").alias("edge_3")
    )


def value_tier(spend: Column) -> Column:
    """Right-closed bins over the broadcast edges; equal edges give the lowest matching tier."""
    return (
        F.when(spend <= F.col("edge_1"), "Low")
        .when(spend <= F.col("edge_2"), "Medium")
        .when(spend <= F.col("edge_3"), "High")
        .otherwise("VIP")
    )


def master_from_profile(profile: DataFrame, as_of) -> DataFrame:
    labelled = labels_from_profile(profile, as_of)
    edges = tier_edges(labelled)
    # The three edges enter as one scalar subquery: computed once, then used as constants.
    bounds = edges.select(F.struct("edge_1", "edge_2", "edge_3")).scalar()
    with_edges = labelled.withColumns({e: bounds.getField(e) for e in ("edge_1", "edge_2", "edge_3")})
    completed = F.col("frequency_total_bookings")
    return with_edges.select(
        "is_churned",
        "customer_id",
        "job_category",
        "age",
        "recency_days",
        "frequency_total_bookings",
        "frequency_cancelled_bookings",
        "frequency_noshow_bookings",
        "cancellation_rate",
        "monetary_total_spent",
        "monetary_avg_per_booking",
        "monetary_max_booking",
        "monetary_avg_per_night",
        "total_nights_stayed",
        "avg_nights_per_stay",
        "frequency_bookings_per_year",
        (F.col("monetary_total_spent") / (completed + F.lit(1.0))).alias("avg_spend_per_booking"),
        ratio(completed, F.col("recency_days") + 1).alias("engagement_score"),
        value_tier(F.col("monetary_total_spent")).alias("value_tier"),
    )


def master_dataset(customers: DataFrame, bookings: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Churn label, RFM and engagement features and spend tier of every labelled customer, in master column order."""
    return master_from_profile(customer_profile(customers, bookings, as_of), as_of)


def value_tier_edges(customers: DataFrame, bookings: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return tier_edges(labels_from_profile(customer_profile(customers, bookings, as_of), as_of))


# --- point in time -------------------------------------------------------------------------


def bookings_known_on(bookings: DataFrame, as_of, columns: Sequence[str] = STAT_BOOKING_COLUMNS) -> DataFrame:
    """Booking versions written by the end of as_of, reduced to the latest, then check-ins by as_of."""
    written = bookings.where(F.col("updated_at") < midnight_after(as_of))
    return current_bookings(written, columns).where(F.col("check_in_date") <= date_lit(as_of))


def customers_known_on(customers: DataFrame, as_of) -> DataFrame:
    return customers.where(F.col("join_date") <= date_lit(as_of))


def point_in_time_profile(customers: DataFrame, bookings: DataFrame, as_of) -> DataFrame:
    cust = current_customers(customers_known_on(customers, as_of)).select("customer_id", "join_date", "job_category", "age")
    stats = customer_booking_stats(bookings_known_on(bookings, as_of))
    return with_rfm_columns(cust.join(stats, "customer_id", "left"), as_of)


def point_in_time_rfm(customers: DataFrame, bookings: DataFrame, as_of=config.DEFAULT_PAST_AS_OF) -> DataFrame:
    return point_in_time_profile(customers, bookings, as_of).select(*schemas.RFM_COLUMNS)


def point_in_time_churn_labels(customers: DataFrame, bookings: DataFrame, as_of=config.DEFAULT_PAST_AS_OF) -> DataFrame:
    return labels_from_profile(point_in_time_profile(customers, bookings, as_of), as_of).select(*schemas.LABEL_COLUMNS)


# --- jobs over a tables folder ---------------------------------------------------------------


def _cb(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "bookings")


def rfm_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_features(*_cb(spark, tables_dir))


def churn_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_labels(*_cb(spark, tables_dir))


def off_season_guests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off_season_guests(*_cb(spark, tables_dir))


def last_completed_booking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_completed_booking(*_cb(spark, tables_dir))


def value_tier_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_tier_edges(*_cb(spark, tables_dir))


def master_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_dataset(*_cb(spark, tables_dir))


def point_in_time_rfm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_in_time_rfm(*_cb(spark, tables_dir))


def point_in_time_churn_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return point_in_time_churn_labels(*_cb(spark, tables_dir))


def current_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_bookings(read_table(spark, tables_dir, "bookings"))


def current_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_customers(read_table(spark, tables_dir, "customers"))


def with_support_contacts(master: DataFrame, support_logs: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Add each customer's number of support contacts, those of the last 90 days, and days since the latest.

    A contact is a distinct interaction up to ``as_of``, whatever its text.  Customers
    without contacts have counts 0 and 9999 days.
    """
    today = F.lit(as_of).cast("date")
    logs = support_logs.select("interaction_id", "customer_id", F.to_date("date").alias("day")).where(F.col("day") <= today)
    contacts = logs.dropDuplicates(["interaction_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("all"), F.count_if(F.datediff(today, "day") < 90).alias("recent"), F.max("day").alias("latest")
    )
    return master.join(contacts, "customer_id", "left").select(
        *master.columns,
        F.coalesce("all", F.lit(0)).cast("long").alias("support_contacts"),
        F.coalesce("recent", F.lit(0)).cast("long").alias("support_contacts_90d"),
        F.coalesce(F.datediff(today, "latest"), F.lit(9999)).alias("days_since_last_contact"),
    )


def customer_support_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_support_contacts(master_dataset_job(spark, tables_dir), read_table(spark, tables_dir, "support_logs"))
