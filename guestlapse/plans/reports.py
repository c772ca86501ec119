"""Summary reports over labels, features, bookings and support logs.

Each report is one aggregation of a customer-sized or booking-sized input, so
partial aggregation keeps the shuffle to one row per group per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestlapse import config
from guestlapse.functions.values import ratio, round_half_even
from guestlapse.operators.ranking import exact_quantiles
from guestlapse.operators.versions import current_bookings, current_customers
from guestlapse.plans import features
from guestlapse.sources.tables import read_table


def churn_rates(labels: DataFrame, *groups: str) -> DataFrame:
    """customers, churned and churn_pct (2 places, halves to even) per group; one row overall without groups."""
    agg = labels.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("is_churned"), F.lit(0)).cast("long").alias("churned")
    )
    return agg.withColumn("churn_pct", round_half_even(ratio(F.col("churned") * 100, F.col("customers"))))


def churn_overall(labels: DataFrame) -> DataFrame:
    return churn_rates(labels)


def churn_by_segment(labels: DataFrame) -> DataFrame:
    return churn_rates(labels, "job_category")


def churn_by_join_cohort(customers: DataFrame, bookings: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Churn rate by sign-up quarter ('YYYY-Qn') and segment of the labelled customers."""
    profile = features.customer_profile(customers, bookings, as_of)
    labels = features.labels_from_profile(profile, as_of)
    quarter = F.format_string("%d-Q%d", F.year("join_date"), F.quarter("join_date"))
    return churn_rates(labels.withColumn("join_quarter", quarter), "join_quarter", "job_category")


def segment_channel_mix(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings, completed stays, revenue and share per segment and booking channel (channels as stored)."""
    cust = current_customers(customers).select("customer_id", "job_category").where(
        F.col("job_category").isin(*config.SEGMENTS)
    )
    cur = current_bookings(bookings, ["customer_id", "booking_channel", "amount_spent", "status"])
    done = F.col("status") == config.COMPLETED
    # Aggregate bookings per (customer, channel) first so a hot customer is one row per task before the join.
    per_cust = cur.groupBy("customer_id", "booking_channel").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(done).alias("completed"),
        F.sum(F.when(done, F.col("amount_spent")).cast(features.AMOUNT)).alias("spent"),
    )
    joined = per_cust.join(cust, "customer_id")
    agg = joined.groupBy("job_category", "booking_channel").agg(
        F.sum("bookings").alias("bookings"),
        F.sum("completed").alias("completed"),
        F.coalesce(F.sum("spent").cast("double"), F.lit(0.0)).alias("revenue"),
    )
    seg_total = F.sum("bookings").over(Window.partitionBy("job_category"))
    return agg.withColumn("share", F.col("bookings") / seg_total).select(
        "job_category",
        "booking_channel",
        F.col("bookings").cast("long"),
        F.col("completed").cast("long"),
        "revenue",
        "share",
    )


def monthly_booking_activity(bookings: DataFrame) -> DataFrame:
    """Bookings, outcomes, revenue and distinct active guests per check-in month."""
    cur = current_bookings(bookings, ["customer_id", "check_in_date", "amount_spent", "status"])
    status = F.col("status")
    done = status == config.COMPLETED
    month = F.trunc("check_in_date", "month").alias("month")
    return cur.groupBy(month).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(done).alias("completed"),
        F.count_if(status == config.CANCELLED).alias("cancelled"),
        F.count_if(status == config.NO_SHOW).alias("no_show"),
        F.coalesce(F.sum(F.when(done, F.col("amount_spent")).cast(features.AMOUNT)).cast("double"), F.lit(0.0)).alias(
            "revenue"
        ),
        F.count_distinct(F.when(done, F.col("customer_id"))).alias("active_customers"),
    )


def support_contact_by_churn(customers: DataFrame, bookings: DataFrame, support_logs: DataFrame) -> DataFrame:
    """Support contact of churned and active labelled customers per segment."""
    labels = features.churn_labels(customers, bookings).select("customer_id", "job_category", "is_churned")
    # Distinct interactions per customer: deduplicate on the key, then one row per customer.
    logs = (
        support_logs.select("interaction_id", "customer_id")
        .dropDuplicates(["interaction_id"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("logs"))
    )
    joined = labels.join(logs, "customer_id", "left")
    agg = joined.groupBy("job_category", "is_churned").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("logs").alias("customers_with_logs"),
        F.coalesce(F.sum("logs"), F.lit(0)).cast("long").alias("logs"),
    )
    return agg.withColumn("logs_per_customer", F.col("logs") / F.col("customers"))


RFM_DESCRIBED = ("recency_days", "frequency_total_bookings", "monetary_total_spent")


def rfm_describe(rfm: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of three RFM features.

    The features are unpivoted into (feature, value) rows once, so one grouped
    aggregation and one grouped distributed rank serve all three.
    """
    long = rfm.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in RFM_DESCRIBED])
        ).alias("fv")
    ).select("fv.*")
    moments = long.groupBy("feature").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quart = exact_quantiles(long, "v", [0.25, 0.5, 0.75], groups=["feature"]).select(
        "feature", F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75")
    )
    return moments.join(quart, "feature", "left").select(
        "feature",
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def label_tier_counts(master: DataFrame) -> DataFrame:
    """Frequency, share and position of each churn label and each value tier."""
    stacked = master.select(
        F.explode(
            F.array(
                F.struct(F.lit("is_churned").alias("column_name"), F.col("is_churned").cast("string").alias("value")),
                F.struct(F.lit("value_tier").alias("column_name"), F.col("value_tier").alias("value")),
            )
        ).alias("cv")
    ).select("cv.*")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("column_name"))
    pos = F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("customers").desc(), F.col("value").asc()))
    return counts.select("column_name", "value", "customers", (F.col("customers") / total).alias("share"), pos.cast("int").alias("position"))


def master_preview(master: DataFrame, rows: int = 10) -> DataFrame:
    """The master rows with the smallest customer ids (a top-k, so no global sort)."""
    return master.orderBy("customer_id").limit(rows)


# --- jobs ---------------------------------------------------------------------------------------


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.churn_labels_job(spark, tables_dir)


def churn_overall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_overall(_labels(spark, tables_dir))


def churn_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_by_segment(_labels(spark, tables_dir))


def churn_by_join_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_by_join_cohort(read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "bookings"))


def segment_channel_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_channel_mix(read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "bookings"))


def monthly_booking_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_booking_activity(read_table(spark, tables_dir, "bookings"))


def support_contact_by_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support_contact_by_churn(
        read_table(spark, tables_dir, "customers"),
        read_table(spark, tables_dir, "bookings"),
        read_table(spark, tables_dir, "support_logs"),
    )


def rfm_describe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_describe(features.rfm_features_job(spark, tables_dir))


def label_tier_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_tier_counts(features.master_dataset_job(spark, tables_dir))


def master_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_preview(features.master_dataset_job(spark, tables_dir))


# --- churn over time --------------------------------------------------------------------------------


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def _month_end(idx) -> F.Column:
    return F.last_day(F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1)))


def churn_trend_monthly(
    customers: DataFrame, bookings: DataFrame, first: dt.date = dt.date(2020, 6, 30), last: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Point-in-time churn per segment at every month end from ``first`` to ``last``.

    Instead of recomputing labels once per month end, each completed booking
    version becomes the range of month ends at which it is the current version
    and already checked in: [month of max(check-in, write day), month before the
    next version's write day].  Versions never superseded only open a range, so
    per customer a running maximum over at most one row per month gives the
    latest completed stay at every month end; the rare superseded versions are
    expanded month by month.  Bookings are aggregated per customer and month
    before any shuffle, so a customer with a tenth of all bookings costs one row
    per month and task.
    """
    m0 = first.year * 12 + first.month - 1
    m1 = last.year * 12 + last.month - 1
    versions = bookings.select("booking_id", "customer_id", "check_in_date", "status", "updated_at").dropDuplicates(
        ["booking_id", "updated_at"]
    )
    nxt = F.lead("updated_at").over(Window.partitionBy("booking_id").orderBy("updated_at"))
    done = (
        versions.withColumn("_next", nxt)
        .where(F.col("status") == config.COMPLETED)
        .select(
            "customer_id",
            F.col("check_in_date").alias("ci"),
            F.greatest(_month_index(F.col("check_in_date")), _month_index(F.to_date("updated_at")), F.lit(m0)).alias("_start"),
            F.when(F.col("_next").isNotNull(), _month_index(F.to_date("_next")) - 1).alias("_end"),
        )
        .where(F.col("_start") <= m1)
    )
    opened = (
        done.where(F.col("_end").isNull())
        .groupBy("customer_id", F.col("_start").alias("m"))
        .agg(F.max("ci").alias("open_ci"))
        .withColumn("point_ci", F.lit(None).cast("date"))
    )
    spans = done.where(F.col("_end").isNotNull() & (F.col("_end") >= F.col("_start")))
    points = (
        spans.select("customer_id", "ci", F.explode(F.sequence("_start", F.least("_end", F.lit(m1)))).alias("m"))
        .groupBy("customer_id", "m")
        .agg(F.max("ci").alias("point_ci"))
        .withColumn("open_ci", F.lit(None).cast("date"))
    )
    events = opened.unionByName(points).groupBy("customer_id", "m").agg(F.max("open_ci").alias("open_ci"), F.max("point_ci").alias("point_ci"))
    per_cust = Window.partitionBy("customer_id").orderBy("m")
    events = events.withColumn("_run", F.max("open_ci").over(per_cust.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_until", F.coalesce(F.lead("m").over(per_cust) - 1, F.lit(m1))
    )
    cust = current_customers(customers).select("customer_id", "join_date", "job_category").where(
        F.col("job_category").isin(*config.SEGMENTS)
    )
    joined = events.join(cust, "customer_id").withColumn("_from", F.greatest(F.col("m"), _month_index(F.col("join_date"))))
    grid = joined.where(F.col("_from") <= F.col("_until")).select(
        "job_category", "m", "_run", "point_ci", F.explode(F.sequence("_from", "_until")).alias("t")
    )
    last_done = F.when(F.col("t") == F.col("m"), F.greatest("_run", "point_ci")).otherwise(F.col("_run"))
    as_of = _month_end(F.col("t"))
    labelled = grid.select("job_category", as_of.alias("as_of"), last_done.alias("_last")).where(F.col("_last").isNotNull())
    labelled = labelled.withColumn(
        "is_churned", (F.datediff("as_of", "_last") > features.segment_threshold(F.col("job_category"))).cast("int")
    )
    return churn_rates(labelled, "as_of", "job_category").select("as_of", "job_category", "customers", "churned", "churn_pct")


def churn_trend_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_trend_monthly(read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "bookings"))
