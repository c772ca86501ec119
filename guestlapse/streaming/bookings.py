"""Streaming jobs over the bookings feed.

``ingest``: exactly-once append of each distinct booking version, with a
stateful ``dropDuplicates`` on (booking_id, updated_at) and a file sink whose
checkpoint records progress.  No watermark: a version is never dropped for
arriving late.

``BookingState``: a ``foreachBatch`` merge that keeps the current version of
every booking, the per-week status counts and the per-customer RFM aggregates
up to date.  Each micro-batch is applied as one store version labelled with its
batch id, so a replayed batch after a restart changes nothing.  Counts and
customer aggregates are updated only for the cells and customers a batch
touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guestlapse import config, schemas
from guestlapse.operators.versions import current_customers
from guestlapse.plans import features
from guestlapse.session import run_dir
from guestlapse.sources.store import Store
from guestlapse.sources.tables import read_table
from guestlapse.streaming.staging import Arrivals

COUNTS_SCHEMA = "week_start date, status string, bookings bigint"
FILES_PER_BUCKET = 4
REPLACED = -1  # in place of a bucket, for versions that a merge replaced


def ingest(stream: DataFrame, sink: str, checkpoint: str):
    """Append every distinct booking version to ``sink`` exactly once (restartable from ``checkpoint``)."""
    return (
        stream.dropDuplicates(["booking_id", "updated_at"])
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def week_start(d) -> F.Column:
    return F.date_trunc("week", d).cast("date")


class BookingState:
    """Current bookings, status counts per check-in week and per-customer booking aggregates, kept by micro-batch merges.

    The current table is split into ``buckets`` by a hash of booking_id and a
    micro-batch rewrites only the buckets it touches.  Status counts and the
    additive customer aggregates (counts, spend, nights) are updated from the
    touched bookings' old and new versions; the latest check-ins and the largest
    spend are recomputed from the current table only for customers where a
    replaced version held that maximum.
    """

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = Store(spark, root)
        self.customers = customers
        self.buckets = buckets

    # -- current table, by bucket ------------------------------------------------------------

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("booking_id"), F.lit(self.buckets)).cast("int")

    def _bucket_paths(self, where: dict[str, str], buckets=None) -> list[str]:
        out = []
        for name, path in sorted(where.items()):
            if name.startswith("current_b"):
                b = int(name[len("current_b"):])
                if buckets is None or b in buckets:
                    out.append(path)
        return out

    def _read_current(self, where: dict[str, str], buckets=None) -> DataFrame:
        paths = self._bucket_paths(where, buckets)
        if not paths:
            return self.spark.createDataFrame([], schemas.BOOKINGS)
        return self.spark.read.schema(schemas.BOOKINGS).parquet(*paths)

    def current(self) -> DataFrame:
        return self._read_current(self.store.locations())

    # -- merge ------------------------------------------------------------------------------

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch:{batch_id}"
        if self.store.applied(label) is not None:
            return
        spark = self.spark
        version = self.store.begin_update()
        where = self.store.locations()
        incoming = batch.select(*schemas.BOOKING_COLUMNS)
        # At most one row per bucket.
        touched = {r["_bucket"] for r in incoming.select(self._bucket().alias("_bucket")).distinct().collect()}
        both = self._read_current(where, touched).withColumn("_new", F.lit(False)).unionByName(incoming.withColumn("_new", F.lit(True)))
        # One shuffle brings a booking's versions together and leaves few files per bucket.
        places = {"_bucket": self._bucket(), "_spread": F.pmod(F.hash("booking_id"), F.lit(FILES_PER_BUCKET))}
        both = both.withColumns(places).repartition(*places)
        newest = Window.partitionBy(*places, "booking_id").orderBy(F.col("updated_at").desc(), "_new")
        ranked = both.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1 or not _new")
        merged = ranked.withColumn("_bucket", F.when(F.col("_rank") == 1, F.col("_bucket")).otherwise(REPLACED))
        path = self.store.staging_path("current", version)
        merged.drop("_spread", "_rank").write.mode("errorifexists").partitionBy("_bucket").parquet(path)
        written = spark.read.schema(T.StructType([*schemas.BOOKINGS.fields]).add("_new", T.BooleanType()).add("_bucket", T.IntegerType())).parquet(path)
        before, after = written.where(F.col("_bucket") == REPLACED), written.where((F.col("_bucket") != REPLACED) & F.col("_new"))
        untouched = self._read_current(where, set(range(self.buckets)) - touched)
        current = written.where(F.col("_bucket") != REPLACED).select(*schemas.BOOKING_COLUMNS).unionByName(untouched)

        counts = self.store.read("status_counts") if self.store.has("status_counts") else spark.createDataFrame([], COUNTS_SCHEMA)

        def cells(df: DataFrame, sign: int) -> DataFrame:
            return df.groupBy(week_start(F.col("check_in_date")).alias("week_start"), "status").agg(
                (F.count(F.lit(1)) * sign).alias("bookings")
            )

        new_counts = (
            counts.unionByName(cells(before, -1))
            .unionByName(cells(after, 1))
            .groupBy("week_start", "status")
            .agg(F.sum("bookings").cast("long").alias("bookings"))
            .where(F.col("bookings") > 0)
        )
        self.store.stage("status_counts", new_counts, version)
        self.store.stage("customer_stats", self._updated_stats(current, before, after), version)
        buckets = {f"current_b{b:04d}": f"{path}/_bucket={b}" for b in touched}
        self.store.commit(version, label, [], {"status_counts", "customer_stats"}, paths=buckets)

    def _updated_stats(self, current: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
        """Customer aggregates after the ``before`` versions of bookings gave way to ``after``, which led to ``current``."""
        spark = self.spark
        stats = self.store.read("customer_stats") if self.store.has("customer_stats") else None
        additive = ["booking_rows", "completed", "cancelled", "no_show", "spent_total", "spent_rows", "nights"]
        maxima = ["last_check_in", "last_completed_check_in", "spent_max"]

        def contrib(df: DataFrame, sign: int) -> DataFrame:
            agg = features.customer_booking_stats(df.select(*features.STAT_BOOKING_COLUMNS))
            return agg.select(
                "customer_id",
                *[(F.coalesce(F.col(c), F.lit(0)) * sign).alias(c) for c in additive],
                *[(F.col(c) if sign > 0 else F.lit(None).cast(agg.schema[c].dataType)).alias(c) for c in maxima],
                *[(F.col(c) if sign < 0 else F.lit(None).cast(agg.schema[c].dataType)).alias(f"_old_{c}") for c in maxima],
                *[(F.col(c) if sign > 0 else F.lit(None).cast(agg.schema[c].dataType)).alias(f"_added_{c}") for c in maxima],
            )

        removed, added = contrib(before, -1), contrib(after, 1)
        if stats is None:
            base = spark.createDataFrame([], added.schema).drop(*[f"{kind}_{c}" for kind in ("_old", "_added") for c in maxima])
        else:
            base = stats
        base = base.select(
            "customer_id",
            *[F.col(c) for c in additive],
            *[F.col(c) for c in maxima],
            *[F.lit(None).cast(base.schema[c].dataType).alias(f"{kind}_{c}") for kind in ("_old", "_added") for c in maxima],
        )
        combined = base.unionByName(removed).unionByName(added).groupBy("customer_id").agg(
            *[F.sum(c).alias(c) for c in additive],
            *[F.max(c).alias(c) for c in maxima],
            *[F.max(f"{kind}_{c}").alias(f"{kind}_{c}") for kind in ("_old", "_added") for c in maxima],
        )
        # A replaced version that held a maximum may lower it, unless a new one reaches it: recompute those customers exactly.
        dirty_cond = None
        for c in maxima:
            reached = F.coalesce(F.col(f"_added_{c}") >= F.col(f"_old_{c}"), F.lit(False))
            cond = F.col(f"_old_{c}").isNotNull() & (F.col(f"_old_{c}") >= F.col(c)) & ~reached
            dirty_cond = cond if dirty_cond is None else dirty_cond | cond
        combined = combined.withColumn("_dirty", F.coalesce(dirty_cond, F.lit(False)))
        clean = combined.where(~F.col("_dirty")).select("customer_id", *additive, *maxima)
        dirty = combined.where(F.col("_dirty")).select("customer_id")
        exact = features.customer_booking_stats(
            current.join(dirty, "customer_id", "left_semi").select(*features.STAT_BOOKING_COLUMNS)
        )
        out = clean.unionByName(exact.select("customer_id", *additive, *maxima))
        # Customers left without any current booking have no row.
        return out.where(F.col("booking_rows") > 0).select(
            "customer_id", "last_check_in", "last_completed_check_in", "booking_rows", "completed", "cancelled",
            "no_show", "spent_total", "spent_rows", "spent_max", "nights",
        )

    def run(self, stream: DataFrame, checkpoint: str):
        return (
            stream.writeStream.foreachBatch(self.merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def rfm(self, as_of=config.DEFAULT_AS_OF) -> DataFrame:
        """RFM features of every known customer with at least one current booking."""
        cust = current_customers(self.customers).select("customer_id", "join_date", "job_category", "age")
        joined = cust.join(self.store.read("customer_stats"), "customer_id", "inner")
        return features.with_rfm_columns(joined, as_of).select(*schemas.RFM_COLUMNS)


# --- jobs ---------------------------------------------------------------------------------------


def _booking_state(spark: SparkSession, tables_dir: str, job: str) -> BookingState:
    folder = run_dir(spark, job)
    arrivals = Arrivals(spark, tables_dir, "bookings", f"{folder}/source")
    state = BookingState(spark, f"{folder}/state", read_table(spark, tables_dir, "customers"))
    arrivals.feed(lambda stream: state.run(stream, f"{folder}/checkpoint"))
    return state


def stream_booking_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_dir(spark, "stream_booking_ingest")
    arrivals = Arrivals(spark, tables_dir, "bookings", f"{folder}/source")
    arrivals.feed(lambda stream: ingest(stream, f"{folder}/sink", f"{folder}/checkpoint"))
    return spark.read.schema(schemas.BOOKINGS).parquet(f"{folder}/sink")


def stream_booking_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _booking_state(spark, tables_dir, "stream_booking_upsert").current().select(*schemas.BOOKING_COLUMNS)


def stream_weekly_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _booking_state(spark, tables_dir, "stream_weekly_status_counts").store.read("status_counts")


def stream_customer_rfm_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _booking_state(spark, tables_dir, "stream_customer_rfm_state").rfm()
