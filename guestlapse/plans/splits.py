"""Train, validation and test splits of the master table, with exact sizes.

Positions come from the distributed ``with_position`` helper, never from an
unpartitioned window, so splitting a billion customers sorts no more than one
range per task.  Class quotas are arithmetic on a per-class count table of one
row per class.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestlapse import config, schemas
from guestlapse.functions.hashing import uniform
from guestlapse.functions.values import ratio
from guestlapse.operators.ranking import with_position
from guestlapse.plans import features
from guestlapse.session import run_dir
from guestlapse.sources.csv_io import read_csv, write_csv

SPLITS = ("train", "validation", "test")


def time_aware_split(master: DataFrame, train_share: float = 0.6, validation_share: float = 0.2) -> DataFrame:
    """Stalest customers first: the first floor(0.6 n) rows train, the next floor(0.2 n) validation, the rest test."""
    ranked = with_position(master.select("customer_id", "is_churned", "recency_days"), [F.col("recency_days").desc(), F.col("customer_id").asc()])
    # n from the ranked rows, which are already materialised, rather than from the master plan again.
    n = F.coalesce(ranked.select(F.max("position")).scalar(), F.lit(0))
    n_train = F.floor(n * F.lit(train_share))
    n_val = F.floor(n * F.lit(validation_share))
    split = (
        F.when(F.col("position") <= n_train, "train").when(F.col("position") <= n_train + n_val, "validation").otherwise("test")
    )
    return ranked.select("customer_id", "is_churned", "recency_days", split.alias("split"))


def apportion(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Split ``total`` between classes in proportion to ``counts``: floors, then the largest remainders (ties to the lower class)."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: total * c // n for k, c in counts.items()}
    rem = {k: total * c % n for k, c in counts.items()}
    for k in sorted(counts, key=lambda k: (-rem[k], k))[: total - sum(base.values())]:
        base[k] += 1
    return base


def class_quotas(counts: dict[int, int], holdout_share: float = config.HOLDOUT_SHARE) -> dict[int, tuple[int, int]]:
    """Per class: (holdout rows, test rows among them)."""
    n = sum(counts.values())
    h = math.ceil(Fraction(str(holdout_share)) * n)
    hold = apportion(h, counts)
    test = apportion(math.ceil(h / 2), hold)
    return {k: (hold[k], test[k]) for k in counts}


def stratified_split(master: DataFrame, seed: int = config.SEED) -> DataFrame:
    """Seeded split with exact per-class sizes; rows ranked within their class by a hash of (seed, customer_id).

    The per-class counts (one row per class) come to the driver to compute the
    quotas; the rows themselves never do.
    """
    rows = master.select("customer_id", "is_churned")
    draw = uniform(seed, "split", F.col("customer_id"))
    ranked = with_position(rows.withColumn("_draw", draw), [F.col("_draw"), F.col("customer_id")], groups=["is_churned"])
    # Per-class counts are the largest positions of the (materialised) ranking: one row per class.
    counts = {r["is_churned"]: r["n"] for r in ranked.groupBy("is_churned").agg(F.max("position").alias("n")).collect()}
    quotas = class_quotas(counts)
    hold = F.lit(None).cast("long")
    test = F.lit(None).cast("long")
    for cls, (h, t) in quotas.items():
        hold = F.when(F.col("is_churned") == cls, F.lit(h)).otherwise(hold)
        test = F.when(F.col("is_churned") == cls, F.lit(t)).otherwise(test)
    split = F.when(F.col("position") <= test, "test").when(F.col("position") <= hold, "validation").otherwise("train")
    return ranked.select("customer_id", "is_churned", split.alias("split"))


def split_profile(time_split: DataFrame) -> DataFrame:
    agg = time_split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("is_churned").alias("churn_rate"),
        F.min("recency_days").alias("min_recency"),
        F.max("recency_days").alias("max_recency"),
    )
    names = time_split.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    # Three split rows: the share's total is a window over them alone.
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return (
        names.join(agg, "split", "left")
        .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
        .withColumn("share", F.coalesce(ratio(F.col("rows"), total), F.lit(0.0)))
        .select("split", "rows", "share", "churn_rate", "min_recency", "max_recency")
    )


def split_segment_mix(time_split: DataFrame, master: DataFrame) -> DataFrame:
    joined = time_split.select("customer_id", "split").join(master.select("customer_id", "job_category"), "customer_id")
    agg = joined.groupBy("split", "job_category").agg(F.count(F.lit(1)).alias("rows"))
    return agg.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("split")))


def write_splits(master: DataFrame, assignment: DataFrame, out_dir: str) -> None:
    """Write all splits in one pass, with all master columns, as headered CSV under out_dir/rows/split=<name>."""
    joined = master.join(assignment.select("customer_id", "split"), "customer_id")
    write_csv(joined.select(*schemas.MASTER_COLUMNS, "split"), f"{out_dir}/rows", "split")


def build_master_dataset(spark: SparkSession, customers: DataFrame, bookings: DataFrame, out_path: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Compute the master table, save it as headered CSV (replacing an earlier one), and return it as saved."""
    write_csv(features.master_dataset(customers, bookings, as_of), out_path)
    return read_csv(spark, out_path, schemas.MASTER)


def split_master_dataset(spark: SparkSession, master_path: str, out_dir: str, seed: int = config.SEED) -> DataFrame:
    """Read the saved master table (a missing file fails), assign stratified splits and write them."""
    master = read_csv(spark, master_path, schemas.MASTER)
    assignment = stratified_split(master, seed)
    # Written once, then read back, so every later step sees the same assignment.
    assignment.write.mode("overwrite").parquet(f"{out_dir}/assignment")
    assignment = spark.read.parquet(f"{out_dir}/assignment")
    write_splits(master, assignment, out_dir)
    return assignment


# --- jobs ------------------------------------------------------------------------------------


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.master_dataset_job(spark, tables_dir)


def time_aware_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_aware_split(_master(spark, tables_dir))


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_split(_master(spark, tables_dir))


def stratified_split_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, share and churn rate of the stratified splits."""
    split = stratified_split(_master(spark, tables_dir)).withColumn("recency_days", F.lit(None).cast("int"))
    return split_profile(split).select("split", "rows", "share", "churn_rate")


def split_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_profile(time_aware_split(_master(spark, tables_dir)))


def split_segment_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    master = _master(spark, tables_dir)
    return split_segment_mix(time_aware_split(master), master)


def _saved_master(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    from guestlapse.sources.tables import read_table

    return build_master_dataset(
        spark, read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "bookings"), f"{folder}/master"
    )


def build_master_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved_master(spark, tables_dir, run_dir(spark, "build_master_dataset"))


def master_csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved_master(spark, tables_dir, run_dir(spark, "master_csv_roundtrip"))


def split_master_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_dir(spark, "split_master_dataset")
    _saved_master(spark, tables_dir, folder)
    return split_master_dataset(spark, f"{folder}/master", f"{folder}/splits")
