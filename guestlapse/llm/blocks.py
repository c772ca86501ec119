"""Compare the rows of a bucket with each other, whatever the size of the bucket.

Rows that share a bucket are candidates for a match.  Buckets with one row are dropped,
and large ones are cut into parts whose pairs are separate blocks, so a task never
needs more than two parts at a time and a hot bucket spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlapse.llm.staging import staged
from guestlapse.llm.words import ranges

PART_ROWS = 2048
PAIRS_AT_ONCE = 1 << 18


def blocks(
    rows: DataFrame, buckets: DataFrame, key: str, order: str | None = None, part_rows: int = PART_ROWS, carried: DataFrame | None = None
) -> DataFrame:
    """Rows of shared buckets with the columns ``bucket``, ``lo``, ``hi`` and ``part``, grouped by the first three.

    ``rows`` has ``bucket`` and the unique ``key``; ``buckets`` has the number of rows
    ``members`` of each bucket with two or more.  Within a block, rows match when lo = hi
    or their parts differ; so every pair of a bucket meets in exactly one block.  Rows of
    a block are sorted by ``order``.  ``carried`` has wide columns by ``key``; they join
    last, so that they cross the network once and not with every step before.
    """
    parts = F.ceil(F.col("members") / part_rows).cast("int")
    part = F.pmod(F.xxhash64(key), parts).cast("int")
    placed = rows.join(staged(buckets, "buckets"), "bucket").withColumn("part", part)
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1))).drop("members")
    placed = placed.withColumn("lo", F.least("part", "_other")).withColumn("hi", F.greatest("part", "_other")).drop("_other")
    if carried is not None:
        placed = placed.join(carried, key)
    return placed.repartition("bucket", "lo", "hi").sortWithinPartitions("bucket", "lo", "hi", *([order] if order else []))


def whole_blocks(
    batches: Iterator[pa.RecordBatch], by: tuple[str, ...] = ("bucket", "lo", "hi"), at_least: int = 4096
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete blocks, with the row after the last one of each row's block.

    A table has fewer than twice ``at_least`` rows, or so many more as one block needs.
    """
    held: list[pa.RecordBatch] = []

    def cut(last: bool) -> Iterator[tuple[pa.Table, np.ndarray]]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = [table.column(c).to_numpy() for c in by]
        fresh = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        edges = np.concatenate([[0], fresh, [len(table)] if last else []]).astype(np.int64)
        done = int(edges[-1])
        held[:] = [] if last else table.slice(done).to_batches()
        if done:
            yield table.slice(0, done), np.repeat(edges[1:], np.diff(edges))

    for batch in batches:
        for start in range(0, len(batch), at_least):
            held.append(batch.slice(start, at_least))
            if sum(map(len, held)) >= at_least:
                yield from cut(False)
    if sum(map(len, held)):
        yield from cut(True)


def pairs(ends: np.ndarray, table: pa.Table, most: int = PAIRS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs to compare, a bounded number at a time."""
    part, same = table.column("part").to_numpy(), table.column("lo").to_numpy() == table.column("hi").to_numpy()
    number = ends - np.arange(len(ends)) - 1
    total = np.cumsum(number)
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + most, "right")))
        left = np.repeat(np.arange(start, stop), number[start:stop])
        right = ranges(np.arange(start, stop) + 1, number[start:stop])
        wanted = same[left] | (part[left] != part[right])
        yield left[wanted], right[wanted]
        start = stop


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row number that each of n rows reaches by the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = np.minimum(new, new[new])
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
