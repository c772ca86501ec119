"""Latest version per key, and one clean attribute row per customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlapse import schemas


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in the given order.

    A ``row_number() = 1`` filter lets Spark keep only each key's best row on the
    map side before the shuffle, so repeated versions never cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_bookings(bookings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per booking_id (exact string), the row with the latest updated_at.

    Rows with equal booking_id and updated_at are copies, so repeats collapse.
    Only ``columns`` are kept, which lets the Parquet scan prune the rest.
    """
    cols = list(columns or schemas.BOOKING_COLUMNS)
    needed = list(dict.fromkeys([*cols, "booking_id", "updated_at"]))
    latest = latest_per_key(bookings.select(*needed), ["booking_id"], [F.col("updated_at").desc()])
    return latest.select(*cols)


def _first_row_order() -> Column:
    # join_date, job_category (byte order), age; nulls last in each.
    return F.struct(
        F.col("join_date").isNull(),
        F.col("join_date"),
        F.col("job_category").isNull(),
        F.col("job_category"),
        F.col("age").isNull(),
        F.col("age"),
    )


def current_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id: attributes of its first row by join_date, job_category, age (nulls last).

    ``rows_seen`` counts the id's rows and ``conflicting`` marks ids whose rows
    are not all equal (null equal to null).  One partial aggregation, so a
    repeated id never gathers its rows in one place.
    """
    whole = F.struct("join_date", "age", "job_category")
    agg = customers.groupBy("customer_id").agg(
        F.min(_first_row_order()).alias("_first"),
        F.count(F.lit(1)).alias("rows_seen"),
        F.min(whole).alias("_lo"),
        F.max(whole).alias("_hi"),
    )
    return agg.select(
        "customer_id",
        F.col("_first.join_date").alias("join_date"),
        F.col("_first.age").alias("age"),
        F.col("_first.job_category").alias("job_category"),
        "rows_seen",
        (~(F.col("_lo") == F.col("_hi"))).alias("conflicting"),
    )
