"""Churn alerts raised while bookings stream in.

The stream's clock is the latest ``updated_at`` seen so far.  After each
micro-batch is merged into the booking state, every labelled customer is
checked against their segment threshold at that clock; a customer whose
status changes gets one alert row ('churn_risk' when they pass the threshold,
'recovered' when a newer completed stay brings them back).  Alert state is one
row per customer, stored with the batch, so a replayed batch raises nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse.operators.versions import current_customers
from guestlapse.plans import features
from guestlapse.session import run_dir
from guestlapse.sources.tables import read_table
from guestlapse.streaming.bookings import BookingState
from guestlapse.streaming.staging import Arrivals

ALERT_SCHEMA = (
    "customer_id bigint, job_category string, alert string, clock date, last_booking_date date, "
    "days_since_last_booking int, churn_threshold int, batch_id bigint"
)


class ChurnAlerts(BookingState):
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.applied(f"alerts:{batch_id}") is not None:
            return
        super().merge(batch, batch_id)  # skips itself when this batch's bookings were already merged
        previous = {t: self.store.read(t) for t in ("alert_state", "alerts", "clock")} if self.store.has("alerts") else None
        version = self.store.begin_update()
        spark = self.spark
        seen = batch.agg(F.max("updated_at").alias("t"))
        clock = seen if previous is None else previous["clock"].unionByName(seen)
        clock = clock.agg(F.max("t").alias("t"))
        today = clock.select(F.to_date("t")).scalar()
        cust = current_customers(self.customers).select("customer_id", "job_category")
        stats = self.store.read("customer_stats").where(F.col("last_completed_check_in").isNotNull())
        thr = features.segment_threshold(F.col("job_category"))
        labelled = stats.join(cust, "customer_id").where(thr.isNotNull()).select(
            "customer_id",
            "job_category",
            F.col("last_completed_check_in").alias("last_booking_date"),
            F.datediff(today, F.col("last_completed_check_in")).alias("days_since_last_booking"),
            thr.alias("churn_threshold"),
        )
        labelled = labelled.withColumn("is_churned", F.col("days_since_last_booking") > F.col("churn_threshold"))
        old = (
            previous["alert_state"] if previous is not None else spark.createDataFrame([], "customer_id bigint, is_churned boolean")
        ).withColumnRenamed("is_churned", "was_churned")
        changed = labelled.join(old, "customer_id", "left").where(
            F.col("is_churned") != F.coalesce(F.col("was_churned"), F.lit(False))
        )
        new_alerts = changed.select(
            "customer_id",
            "job_category",
            F.when(F.col("is_churned"), "churn_risk").otherwise("recovered").alias("alert"),
            today.alias("clock"),
            "last_booking_date",
            F.col("days_since_last_booking").cast("int"),
            F.col("churn_threshold").cast("int"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        alerts = new_alerts if previous is None else previous["alerts"].unionByName(new_alerts)
        self.store.stage("alert_state", labelled.select("customer_id", "is_churned"), version)
        n = self.store.stage("alerts", alerts, version)
        self.store.stage("clock", clock, version)
        self.store.commit(version, f"alerts:{batch_id}", [("alerts", 0, 0, n)], {"alert_state", "alerts", "clock"})


def stream_churn_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_dir(spark, "stream_churn_alerts")
    arrivals = Arrivals(spark, tables_dir, "bookings", f"{folder}/source")
    state = ChurnAlerts(spark, f"{folder}/state", read_table(spark, tables_dir, "customers"))
    arrivals.feed(lambda stream: state.run(stream, f"{folder}/checkpoint"))
    return state.store.read("alerts")
