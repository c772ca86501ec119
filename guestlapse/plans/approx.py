"""Approximate variants for very large inputs: sketch quantiles, sketch distinct counts, near neighbours.

``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per task, so
quartiles of billions of customers never gather the values in one place; with
accuracy 10,000 the rank error is at most n / 10,000.  ``approx_count_distinct``
is a HyperLogLog++ sketch.  Approximate SMOTE compares a guest only with the guests
in the same cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse import config
from guestlapse.operators.neighbours import nearest_rows
from guestlapse.operators.versions import current_bookings
from guestlapse.plans import features, reports, training
from guestlapse.sources.tables import read_table

QUARTILES = [0.25, 0.5, 0.75]
SKETCH_ACCURACY = 10000


def approx_rfm_quantiles(rfm: DataFrame) -> DataFrame:
    long = rfm.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in reports.RFM_DESCRIBED])
        ).alias("fv")
    ).select("fv.*")
    agg = long.groupBy("feature").agg(
        F.percentile_approx("v", QUARTILES, SKETCH_ACCURACY).alias("qs"), F.count("v").alias("count")
    )
    return agg.select(
        "feature", F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in QUARTILES]).alias("q"), F.col("qs").alias("value"))), "count"
    ).select("feature", F.col("col.q").alias("q"), F.col("col.value").alias("value"), "count")


def approx_monthly_active_guests(bookings: DataFrame, rsd: float = 0.005) -> DataFrame:
    done = current_bookings(bookings, ["customer_id", "check_in_date", "status"]).where(F.col("status") == config.COMPLETED)
    return done.groupBy(F.trunc("check_in_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers")
    )


def approx_value_tier_edges(customers: DataFrame, bookings: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    labelled = features.labels_from_profile(features.customer_profile(customers, bookings, as_of), as_of)
    agg = labelled.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("monetary_total_spent", QUARTILES, SKETCH_ACCURACY).alias("e"),
    )
    return agg.select("customers", *[F.col("e")[i].alias(f"edge_{i + 1}") for i in range(3)])


def cell_neighbours(bases: DataFrame, pool: DataFrame, k: int = config.SMOTE_NEIGHBOURS) -> DataFrame:
    """Approximately the k nearest pool rows of each base: those in its own cell of similar rows."""
    return nearest_rows(bases, pool, k, exact=False)


# --- jobs ----------------------------------------------------------------------------------------


def approx_rfm_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rfm_quantiles(features.rfm_features_job(spark, tables_dir))


def approx_monthly_active_guests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_monthly_active_guests(read_table(spark, tables_dir, "bookings"))


def approx_value_tier_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_value_tier_edges(read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "bookings"))


def approx_smote_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.smote_oversample(training.training_rows(spark, tables_dir), neighbours=cell_neighbours)
