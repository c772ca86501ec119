"""Exact global positions and running totals without a single-task window.

A window with no PARTITION BY (or one partitioned by a handful of classes or
models) sorts all of its rows in one task.  These helpers range-partition the
rows instead, number or total them inside each range, and add the offsets of
the earlier ranges from a small per-range table whose size is bounded by the
number of ranges plus the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlapse.session import shuffle_partitions, work_dir

_INDEX_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def _ranges(df: DataFrame, keys: Sequence[Column], partitions: int | None) -> DataFrame:
    n = partitions or shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def _pin(df: DataFrame) -> DataFrame:
    """Write the numbered ranges once to the checkpoint folder.

    The per-range totals and the rows must see the same range boundaries;
    range partitioning samples its input, so two evaluations could cut the
    ranges differently.  A reliable checkpoint fixes them and also survives
    the loss of an executor.
    """
    return checkpoint(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint in the shared folder named by ``spark.checkpoint.dir``."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its group in the given order.

    ``order`` should be a total order (add a unique key as the last tie-breaker)
    when positions must be reproducible.  ``groups`` must have few values
    (classes, models): the offsets table has at most ranges + groups rows and
    is broadcast.
    """
    keys = [F.col(g) for g in groups] + list(order)
    ranged = _ranges(df, keys, partitions).withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_range", F.shiftright("_mid", _INDEX_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND((1 << _INDEX_BITS) - 1)
    )
    ranged = _pin(ranged)
    spans = ranged.groupBy("_range", *groups).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    out = ranged.join(F.broadcast(offsets.drop("_rows")), ["_range", *groups])
    return out.withColumn(name, (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("long")).drop(
        "_mid", "_range", "_idx", "_first", "_before"
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    values: Sequence[str],
    groups: Sequence[str] = (),
    prefix: str = "cum_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over the rows up to and including this one, per group, in order.

    Rows are range-partitioned on (groups, order); each range is totalled with a
    window over that range alone, and earlier ranges' totals are added from a
    broadcast table of at most ranges + groups rows.
    """
    keys = [F.col(g) for g in groups] + list(order)
    ranged = _ranges(df, keys, partitions).withColumn("_range", F.spark_partition_id())
    local = Window.partitionBy("_range", *groups).orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged
    for v in values:
        summed = summed.withColumn(f"_local_{v}", F.sum(v).over(local))
    summed = _pin(summed)
    ranged = summed
    spans = ranged.groupBy("_range", *groups).agg(*[F.sum(v).alias(f"_span_{v}") for v in values])
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        "_range", *groups, *[F.coalesce(F.sum(f"_span_{v}").over(before), F.lit(0)).alias(f"_before_{v}") for v in values]
    )
    out = summed.join(F.broadcast(offsets), ["_range", *groups])
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_local_{v}") + F.col(f"_before_{v}"))
    return out.drop("_range", *[f"_local_{v}" for v in values], *[f"_before_{v}" for v in values])


def exact_quantiles(
    df: DataFrame, value: str, fractions: Sequence[float], groups: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Linearly interpolated quantiles: the q quantile lies at 0-based position q * (n - 1).

    One row per group (one row overall without groups, with n = 0 and null
    quantiles when there are no values): the groups, n, then q_<i> per fraction.

    Equal values are counted before anything is sorted, so heavy ties are one row.
    Running totals over the distinct values then say which value stands at a
    position: the smallest one whose total reaches it.  ``groups`` must have few values.
    """
    groups = list(groups)
    values = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = values.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_rows"))
    running = with_running_totals(counts, [F.col("_v").asc()], ["_rows"], groups=groups, partitions=partitions)
    sizes = F.broadcast(running.groupBy(*groups).agg(F.sum("_rows").alias("_n")))
    running = running.join(sizes, groups) if groups else running.crossJoin(sizes)

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("cum__rows") > position, F.col("_v")))

    places = [(F.col("_n") - 1) * F.lit(float(q)) for q in fractions]
    found = running.groupBy(*groups).agg(
        F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("n"),
        *[at(F.floor(p)).alias(f"_low_{i}") for i, p in enumerate(places)],
        *[at(F.ceil(p)).alias(f"_high_{i}") for i, p in enumerate(places)],
    )
    parts = [(F.col("n") - 1) * F.lit(float(q)) for q in fractions]
    return found.select(
        *groups,
        "n",
        *[
            (F.col(f"_low_{i}") + (F.col(f"_high_{i}") - F.col(f"_low_{i}")) * (p - F.floor(p))).alias(f"q_{i}")
            for i, p in enumerate(parts)
        ],
    )
