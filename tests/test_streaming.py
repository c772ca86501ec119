"""Final state of each streaming job against reference SQL over the same tables."""

import os

import pytest

from guestlapse.streaming import bookings, streaming_sql as q


def test_alerts_end_in_the_final_labels(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from guestlapse.plans import features
    from guestlapse.sources.tables import read_table
    from guestlapse.streaming import alerts

    got = alerts.stream_churn_alerts_job(spark, sf001)
    clock = got.agg(F.max("clock")).first()[0]
    last = got.withColumn("_n", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("batch_id").desc())))
    churned = {r.customer_id for r in last.where("_n = 1 AND alert = 'churn_risk'").collect()}
    labels = features.churn_labels(read_table(spark, sf001, "customers"), read_table(spark, sf001, "bookings"), clock)
    assert churned == {r.customer_id for r in labels.where("is_churned = 1").collect()}


def test_replayed_batch_changes_nothing(spark, sf001):
    from guestlapse.session import run_dir
    from guestlapse.sources.tables import read_table
    from guestlapse.streaming.bookings import BookingState

    bookings = read_table(spark, sf001, "bookings")
    state = BookingState(spark, f"{run_dir(spark, 'test_replay')}/state", read_table(spark, sf001, "customers"), buckets=8)
    first, second = bookings.randomSplit([0.5, 0.5], seed=7)
    state.merge(first, 0)
    state.merge(second, 1)
    once = sorted(state.current().collect())
    state.merge(second, 1)  # a replay after a restart
    assert sorted(state.current().collect()) == once
    counts = {(r.week_start, r.status): r.bookings for r in state.store.read("status_counts").collect()}
    assert sum(counts.values()) == len(once)
