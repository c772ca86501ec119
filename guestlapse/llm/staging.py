"""Intermediate tables and links shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from guestlapse.session import run_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def extended(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by the columns of a schema string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


_recorders: list[list[str]] = []


@contextmanager
def recorded() -> Iterator[list[str]]:
    """Collect the folders of the tables that are staged inside the block."""
    made: list[str] = []
    _recorders.append(made)
    try:
        yield made
    finally:
        _recorders.remove(made)


def discard(spark: SparkSession, made: list[str]) -> None:
    """Delete recorded folders, once nothing that is still to be computed reads them."""
    for folder in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    made.clear()
    free_shuffles(spark)


def free_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished queries deleted.

    Spark does so when the driver's JVM collects their plans, which a driver with memory to
    spare may put off until the disks are full.
    """
    spark.sparkContext._jvm.System.gc()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers a few megabytes of rows at once inside the block, however long their texts are.

    Spark's own limits let 10,000 rows through: tens of megabytes of text, held several
    times over by both the executor and the worker.
    """
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    The files outlive any executor, cut the lineage, keep column pruning, and give
    Spark a real size: joins with a small staged table are broadcast by Spark's own
    threshold, larger ones are shuffled with skewed partitions split at run time.
    """
    path = run_dir(df.sparkSession, name)
    for made in _recorders:
        made.append(path)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links do
    not matter.  Returns ``node``, ``component`` for every node with a link to
    another one; null ends are ignored.  Alternates the large-star and small-star
    steps: every round hangs nodes onto smaller neighbours until only stars with the
    smallest node as centre are left.  Each step is one aggregation and one join.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = staged(edges, "links")
    before = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = staged(large, "large-star")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
