"""Row-by-row validation of the incoming booking stream, routing rows to the store or to quarantine.

Exact repeats are dropped with a stateful ``dropDuplicates``; guest lookups are
stream-static joins against the stored customers and the week's sign-ups.
Each micro-batch writes its valid and failing rows into folders named by the
batch id, so a replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse.functions.values import failed_rules
from guestlapse.operators.ranking import checkpoint
from guestlapse.plans.quality import batch_booking_checks
from guestlapse.session import run_dir
from guestlapse.sources.tables import read_table
from guestlapse.streaming.staging import Arrivals

KEY_COLUMNS = ["booking_id", "customer_id", "signup_ref", "received_at"]


def validate(stream: DataFrame, customers: DataFrame, customer_batch: DataFrame) -> DataFrame:
    """Every distinct batch row with its failed rules (``reasons``) and ``is_valid``."""
    known = checkpoint(customers.select("customer_id").distinct()).withColumn("_known", F.lit(True))
    refs = checkpoint(customer_batch.select("signup_ref").distinct()).withColumn("_ref", F.lit(True))
    rows = stream.dropDuplicates().join(known, "customer_id", "left").join(refs, "signup_ref", "left")
    cid = F.col("customer_id")
    no_guest = (cid.isNull() & F.col("_ref").isNull()) | (cid.isNotNull() & F.col("_known").isNull())
    reasons = failed_rules(batch_booking_checks(no_guest))
    return rows.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0).drop("_known", "_ref")


def route(out_dir: str):
    """foreachBatch writer: valid rows to out_dir/store, failing rows with reasons to out_dir/quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where("is_valid").drop("is_valid", "reasons").write.mode("overwrite").parquet(f"{out_dir}/store/batch={batch_id}")
        batch.where("NOT is_valid").drop("is_valid").write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    return write


def stream_quarantine_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_dir(spark, "stream_quarantine_bookings")
    arrivals = Arrivals(spark, tables_dir, "booking_batch", f"{folder}/source")
    customers, sign_ups = read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "customer_batch")
    arrivals.feed(
        lambda stream: validate(stream, customers, sign_ups)
        .writeStream.foreachBatch(route(f"{folder}/out"))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    valid = spark.read.parquet(f"{folder}/out/store").select(*KEY_COLUMNS, F.lit(True).alias("is_valid"), F.array().cast("array<string>").alias("reasons"))
    failed = spark.read.parquet(f"{folder}/out/quarantine").select(*KEY_COLUMNS, F.lit(False).alias("is_valid"), "reasons")
    return valid.unionByName(failed)
