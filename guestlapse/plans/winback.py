"""How long guests stay away, what win-back offers would have brought, and what churned guests wrote to support."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestlapse import config
from guestlapse.functions.values import ratio
from guestlapse.operators.ranking import checkpoint
from guestlapse.operators.versions import current_bookings, current_customers
from guestlapse.plans import features
from guestlapse.session import run_dir
from guestlapse.sources.tables import read_table

OFFER_COST = 20.0
ANSWER_DAYS = 30
LAST_OFFER = dt.date(2024, 12, 2)
NO_TERM = r"[^\p{L}\p{M}\p{N}]+"


def stay_dates(customers: DataFrame, bookings: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct dates of completed stays with what was spent, for guests of a valid segment.

    A guest has at most one row per day, so later windows over a guest are bounded.
    """
    done = current_bookings(bookings, ["customer_id", "check_in_date", "amount_spent", "status"]).where(F.col("status") == config.COMPLETED)
    done = done.where(F.col("check_in_date") <= F.lit(as_of))
    days = done.groupBy("customer_id", F.col("check_in_date").alias("day")).agg(F.sum(F.col("amount_spent").cast(features.AMOUNT)).alias("spent"))
    guests = current_customers(customers).where(F.col("job_category").isin(*config.SEGMENTS)).select("customer_id", "job_category")
    return days.join(guests, "customer_id")


def guest_return_curve(customers: DataFrame, bookings: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Share of guests per segment who are still away after so many days.

    Every stay starts an absence.  One that has not ended yet counts as at risk for as long
    as it has lasted, so recent guests don't bias the curve.
    """
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    away = stay_dates(customers, bookings, as_of).withColumn("next", following)
    length = F.datediff(F.coalesce("next", F.lit(as_of)), "day").alias("days_away")
    counts = away.groupBy("job_category", length).agg(F.count(F.lit(1)).alias("absences"), F.count("next").alias("returned"))
    # One row per segment and day from here on.
    longer = Window.partitionBy("job_category").orderBy(F.col("days_away").desc())
    sooner = Window.partitionBy("job_category").orderBy("days_away").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("at_risk", F.sum("absences").over(longer)).where("returned > 0")
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(sooner)
    past = F.col("days_away") > features.segment_threshold(F.col("job_category"))
    return counts.select("job_category", "days_away", "at_risk", "returned", share.alias("share_away"), past.alias("past_threshold"))


def winback_offers(customers: DataFrame, bookings: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF, last: dt.date = LAST_OFFER) -> DataFrame:
    """One offer per absence that passes the segment's churn threshold, on the Monday after, with its outcome.

    Offers of a guest lie further apart than an answer may take, so a stay answers the
    latest offer before it, if any.
    """
    guest = Window.partitionBy("customer_id").orderBy("day")
    offer = F.next_day(F.date_add("day", features.segment_threshold(F.col("job_category"))), "Mon")
    days = stay_dates(customers, bookings, as_of).withColumns({"offer_date": offer, "next": F.lead("day").over(guest)})
    made = (F.col("offer_date") <= F.lit(last)) & (F.col("next").isNull() | (F.col("next") > F.col("offer_date")))
    days = days.withColumn("offer_date", F.when(made, F.col("offer_date")))
    latest = F.max("offer_date").over(guest.rowsBetween(Window.unboundedPreceding, -1))
    answers = days.withColumn("answered", latest).where(F.datediff("day", "answered").between(1, ANSWER_DAYS))
    saved = answers.groupBy("customer_id", F.col("answered").alias("offer_date")).agg(F.coalesce(F.sum("spent"), F.lit(0)).alias("saved"))
    offers = days.where("offer_date is not null").select("customer_id", "job_category", "offer_date")
    joined = offers.join(saved, ["customer_id", "offer_date"], "left")
    return joined.select(*offers.columns, F.col("saved").isNotNull().alias("converted"), F.coalesce("saved", F.lit(0)).cast(features.AMOUNT).alias("saved_revenue"))


def campaign_return(offers: DataFrame, cost: float = OFFER_COST) -> DataFrame:
    """Conversion, revenue and cost per week and segment."""
    sums = offers.groupBy("offer_date", "job_category").agg(
        F.count(F.lit(1)).alias("offers"), F.count_if("converted").alias("converted"), F.sum("saved_revenue").cast("double").alias("saved_revenue")
    )
    spent = F.col("offers") * F.lit(cost)
    return sums.select(
        "offer_date", "job_category", "offers", "converted", ratio(F.col("converted"), F.col("offers")).alias("conversion_rate"),
        "saved_revenue", spent.alias("incentive_cost"), (F.col("saved_revenue") - spent).alias("retention_roi"),
    )


def support_terms(labelled: DataFrame, support_logs: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Terms of each labelled customer's support logs, weighted by how few customers use them.

    A term is a run of letters, marks and digits in lower case.  Re-sent logs count once.
    """
    logs = support_logs.where((F.to_date("date") <= F.lit(as_of)) & F.col("log_text").isNotNull())
    logs = logs.dropDuplicates(["interaction_id"]).join(labelled.select("customer_id"), "customer_id", "left_semi")
    terms = logs.select("customer_id", F.explode(F.array_remove(F.split(F.lower("log_text"), NO_TERM), "")).alias("term"))
    counts = checkpoint(terms.groupBy("customer_id", "term").agg(F.count(F.lit(1)).alias("occurrences")))
    users = counts.groupBy("term").agg(F.count(F.lit(1)).alias("customers_with_term"))
    everyone = counts.select(F.count_distinct("customer_id")).scalar()
    weight = F.col("occurrences") * F.log((1 + everyone) / (1 + F.col("customers_with_term")))
    return counts.join(users, "term").select("customer_id", "term", "occurrences", "customers_with_term", weight.alias("weight"))


# --- jobs -------------------------------------------------------------------------------------


def guest_return_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return guest_return_curve(read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "bookings"))


def campaign_retention_roi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'campaign_retention_roi')}/offers"
    winback_offers(read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "bookings")).write.parquet(path)
    return campaign_return(spark.read.parquet(path))


def support_text_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support_terms(features.churn_labels_job(spark, tables_dir), read_table(spark, tables_dir, "support_logs"))
