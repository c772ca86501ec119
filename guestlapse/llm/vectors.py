"""Near-duplicate embeddings by random-hyperplane hashing.

Equal vectors are compared once.  In each of several tables a vector falls in the bucket
given by its length and its side of a set of random hyperplanes; vectors that share a
bucket are compared by exact cosine, and links are joined to connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse.llm.blocks import blocks, local_components, pairs, whole_blocks
from guestlapse.llm.staging import connected_components, extended, staged


def table_plan(rows: int, cosine: float, recall: float = 0.995) -> tuple[int, int]:
    """Hyperplanes per table and number of tables.

    As many hyperplanes as keep a bucket's share of unrelated vectors constant while the
    input grows, and enough tables for a pair at exactly ``cosine`` to meet with
    probability ``recall``.
    """
    planes = min(max(8, math.ceil(math.log2(max(rows, 2)))), 31)
    meet = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _lengths(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.list_value_length(rows.column("embedding")).to_numpy()


def _even_parts(rows: pa.RecordBatch | pa.Table, most: int) -> Iterator[tuple[int, int]]:
    """First row and number of rows of parts with neighbouring vectors of one length."""
    edges = [0, *(np.flatnonzero(np.diff(_lengths(rows))) + 1).tolist(), len(rows)]
    for begin, end in zip(edges[:-1], edges[1:]):
        for start in range(begin, end, most):
            yield start, min(most, end - start)


def _bucketed(vectors: DataFrame, planes: int, tables: int, seed: int) -> DataFrame:
    weights = (1 << np.arange(planes, dtype=np.int64))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals = lru_cache(1)(lambda width: np.random.default_rng(seed).standard_normal((width, planes * tables)))
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(_lengths(batch), kind="stable")))
            for start, number in _even_parts(batch, 2000):
                part = batch.slice(start, number)
                matrix = _matrix(part.column("embedding"))
                side = (matrix @ normals(matrix.shape[1]) > 0).reshape(len(part), tables, planes) @ weights
                hashes = pa.ListArray.from_arrays(np.arange(0, side.size + 1, tables, dtype=np.int32), pa.array(side.astype(np.int32).ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, hashes], [*part.schema.names, "sides"])

    return vectors.mapInArrow(sides, extended(vectors, "sides array<int>"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.995, seed: int = 11) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` of each row of vec_id and embedding.

    Null vectors, zero vectors and vectors with null or non-finite components have no
    links.  Vectors link only with others of their own length.  Repeated rows are vectors
    of their own and link with each other.  A vector is kept if it has the smallest id of
    its component; no link is below ``cosine``, and a link at exactly ``cosine`` is found
    with probability ``recall``, closer ones more surely.
    """
    vectors = vectors.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    distinct = staged(distinct, "distinct-vectors")
    planes, tables = table_plan(distinct.count(), cosine, recall)
    hashed = staged(_bucketed(distinct, planes, tables, seed), "hashed-vectors")
    rows = hashed.select("rep", F.size("embedding").cast("long").alias("length"), F.posexplode("sides").alias("table", "side"))
    # Sides have 31 bits at most; the length in front also keeps vectors of one length together when buckets are sorted.
    turn = F.col("length") * tables + F.col("table")
    rows = rows.select("rep", "table", (F.shiftleft(turn, 31) + F.col("side")).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")

    def compared(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        matrix = _matrix(table.column("embedding"))
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        sides = table.column("sides").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        turn, rep, copies = (table.column(c).to_numpy() for c in ("table", "rep", "copies"))
        links, found = np.zeros(len(table), np.int64), []
        for a, b in pairs(ends, table):
            near = np.einsum("ij,ij->i", matrix[a], matrix[b]) >= cosine
            a, b = a[near], b[near]
            # A pair that shares several tables' buckets counts in the first of them.
            once = np.argmax(sides[a] == sides[b], axis=1) == turn[a]
            a, b = a[once], b[once]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            found.append((a, b))
        label = local_components(len(table), *map(np.concatenate, zip(*found))) if found else np.arange(len(table))
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(rep[some]), pa.array(links[some]), pa.array(rep[label[some]])], ["rep", "links", "to"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, stops in whole_blocks(batches):
            for start, number in _even_parts(held, len(held)):
                yield compared(held.slice(start, number), stops[start : start + number] - start)

    whole = hashed.select("rep", "copies", "embedding", "sides")
    linked = staged(blocks(rows, shared, "rep", carried=whole).mapInArrow(link, "rep long, links long, to long"), "vector-links")
    component = connected_components(linked.select(F.col("rep").alias("a"), F.col("to").alias("b")))
    links = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "rep", "left").join(component.withColumnRenamed("node", "rep"), "rep", "left")
    classes = classes.select(
        F.col("embedding").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
        F.coalesce("component", "rep").alias("_component"),
    )
    out = vectors.join(staged(classes, "vector-classes"), F.col("embedding") == F.col("_vector"), "left")
    component_id = F.coalesce("_component", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(True)).alias("kept"),
    )


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
