"""Rolling five-year retention of bookings and support logs, and pruning of customers left without bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse import config
from guestlapse.plans.features import date_lit
from guestlapse.sources.tables import read_table


def cutoff(as_of=config.DEFAULT_AS_OF) -> Column:
    return F.date_sub(date_lit(as_of), config.RETENTION_DAYS)


def kept_bookings(bookings: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Booking rows with check-in on or after the cutoff (pushed down to the Parquet scan)."""
    return bookings.where(F.col("check_in_date") >= cutoff(as_of))


def kept_logs(support_logs: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return support_logs.where(F.col("date") >= cutoff(as_of).cast("timestamp_ntz"))


def retention_window(bookings: DataFrame, support_logs: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    b = kept_bookings(bookings, as_of).select(
        F.lit("bookings").alias("source"), F.col("booking_id").alias("record_id"), "customer_id", F.col("check_in_date").alias("record_date")
    )
    s = kept_logs(support_logs, as_of).select(
        F.lit("support_logs").alias("source"), F.col("interaction_id").alias("record_id"), "customer_id", F.to_date("date").alias("record_date")
    )
    return b.unionByName(s)


def pruned_customer_ids(customers: DataFrame, bookings: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Distinct customer ids with no booking left after retention (anti-join, no id list on the driver)."""
    remaining = kept_bookings(bookings, as_of).select("customer_id").distinct()
    return customers.select("customer_id").distinct().join(remaining, "customer_id", "left_anti")


def prune_customers(customers: DataFrame, bookings: DataFrame, support_logs: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    pruned = pruned_customer_ids(customers, bookings, as_of)
    logs = kept_logs(support_logs, as_of).groupBy("customer_id").agg(F.count(F.lit(1)).alias("log_rows"))
    return pruned.join(logs, "customer_id", "left").select("customer_id", F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows"))


def apply_retention(
    customers: DataFrame, bookings: DataFrame, support_logs: DataFrame, as_of=config.DEFAULT_AS_OF, pruned: DataFrame | None = None
):
    """(customers, bookings, support_logs) after retention: old rows, customers left without bookings and their logs go.

    ``pruned`` may pass the already computed ids of customers without a remaining booking.
    """
    kept_b = kept_bookings(bookings, as_of)
    pruned = pruned if pruned is not None else pruned_customer_ids(customers, bookings, as_of)
    kept_c = customers.join(pruned, "customer_id", "left_anti")
    kept_s = kept_logs(support_logs, as_of).join(pruned, "customer_id", "left_anti")
    return kept_c, kept_b, kept_s


# --- jobs -------------------------------------------------------------------------------------


def retention_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention_window(read_table(spark, tables_dir, "bookings"), read_table(spark, tables_dir, "support_logs"))


def prune_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prune_customers(*[read_table(spark, tables_dir, t) for t in ("customers", "bookings", "support_logs")])
