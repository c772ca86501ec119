"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a sequence of opening turns, whatever conversations have it.  Conversations are
cut into parts of 16 turns; a part starts with a hash of all turns before it, so every
part stands for itself and a very long conversation is many short rows.  Range-sharded
rows become matrices of turn ids, padded with -1.  Sorting a matrix by its columns brings
equal openings together: where a column or one to its left changes, a node starts, and one
segmented reduction per column sums up all nodes of that depth.  A node at the edge of a
shard has a row in several matrices; these are added up by its hash.

Sums over subtrees need no walk through the levels.  What a node adds is booked on its
smallest conversation, so the sum over a node's members holds all that lies below it, plus
what its smallest member has booked above it, which is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlapse.llm.staging import staged
from guestlapse.operators.ranking import with_position, with_running_totals

PART_TURNS = 16
HASH_RANGE = 1 << 62  # hashes of openings are sums modulo this


def in_order(turns: DataFrame, *ties: str) -> DataFrame:
    """Add ``place``, which counts the turns of each conversation from 1.

    Null turn numbers come first, and turns with one number stand in order of ``ties``.
    All turns are numbered together, so one long conversation spreads over many tasks.
    """
    numbered = with_position(turns, [F.col(c) for c in ("conv_id", "turn", *ties)], name="number")
    first = numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    return numbered.join(first, "conv_id").withColumn("place", F.col("number") - F.col("first") + 1).drop("number", "first")


def _before(totals: DataFrame, order: str, values: list[str]) -> DataFrame:
    """Add ``before_<v>``: the sum of ``v`` over the earlier rows of the same conversation."""
    running = with_running_totals(totals, [F.col("conv_id"), F.col(order)], values)
    earlier = {v: F.col(f"cum_{v}") - F.col(v) for v in values}
    bases = running.groupBy("conv_id").agg(*[F.min(c).alias(f"_base_{v}") for v, c in earlier.items()])
    joined = running.join(bases, "conv_id")
    return joined.withColumns({f"before_{v}": c - F.col(f"_base_{v}") for v, c in earlier.items()}).drop(*[f"{p}_{v}" for v in values for p in ("cum", "_base")])


def conversation_parts(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation and part: ``before``, a hash of the turns before it, and the arrays ``steps`` and ``chars``."""
    text = F.coalesce("text", F.lit(""))
    known = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.coalesce("role", F.lit("")), text).alias("said"), F.length(text).cast("long").alias("chars")
    )
    step = F.xxhash64("place", "said").bitwiseAND(HASH_RANGE - 1).alias("step")
    placed = in_order(known, "said", "chars").select("conv_id", F.expr(f"(place - 1) div {PART_TURNS}").alias("part"), "place", step, "chars")
    listed = F.sort_array(F.collect_list(F.struct("place", "step", "chars")))
    parts = placed.groupBy("conv_id", "part").agg(listed.alias("t"), F.sum(F.col("step").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"))
    silent = members.where("conv_id is not null").select("conv_id").distinct().join(parts.select("conv_id"), "conv_id", "left_anti")
    parts = staged(parts.select("conv_id", "part", "total", F.col("t.step").alias("steps"), F.col("t.chars").alias("chars")), "parts")
    hashed = _before(parts.select("conv_id", "part", "total"), "part", ["total"])
    hashed = hashed.select("conv_id", "part", (F.col("before_total") % HASH_RANGE).cast("long").alias("before"))
    none, empty = F.lit(0).cast("long"), F.array().cast("array<long>")
    without = silent.select("conv_id", none.alias("part"), none.alias("before"), empty.alias("steps"), empty.alias("chars"))
    return parts.drop("total").join(hashed, ["conv_id", "part"]).select(without.columns).unionByName(without)


def node_sums(parts: DataFrame, values: list[str]) -> DataFrame:
    """Per node: depth, its hash ``node`` and its parent's ``above``, smallest conv_id, chars, and sums of ``values`` over its members."""
    added = ", ".join(f"{v} long" for v in values)

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            conv, part, before, *summed = (batch.column(c).to_numpy() for c in ("conv_id", "part", "before", *values))
            length = batch.column("steps").value_lengths().to_numpy().astype(np.int64)
            filled = np.arange(max(length.max(), 1)) < length[:, None]
            steps, chars = np.full(filled.shape, -1), np.zeros(filled.shape, np.int64)
            steps[filled], chars[filled] = (batch.column(c).flatten().to_numpy() for c in ("steps", "chars"))
            table = np.column_stack([part, before, steps])
            order = np.lexsort(table.T[::-1])
            table, chars, filled, conv, summed = table[order], chars[order], filled[order], conv[order], [v[order] for v in summed]
            changed = np.ones(table.shape, bool)
            np.logical_or.accumulate(table[1:] != table[:-1], axis=1, out=changed[1:])
            # Sums may pass 64 bits; only the lower 62 count.
            hashes = np.cumsum(np.where(filled, table[:, 2:], 0).astype(np.uint64), axis=1) + table[:, 1:2].astype(np.uint64)
            hashes = (np.column_stack([table[:, 1].astype(np.uint64), hashes]) & np.uint64(HASH_RANGE - 1)).astype(np.int64)
            for column in range(-1, filled.shape[1]):
                # Column -1 is the root, a node of every conversation's first part.
                there = filled[:, column] if column >= 0 else table[:, 0] == 0
                starts = np.flatnonzero(changed[:, column + 2 if column >= 0 else 0])
                wanted = there[starts]
                if not wanted.any():
                    continue
                first = starts[wanted]
                reduced = [np.minimum.reduceat(conv, starts), *[np.add.reduceat(v, starts) for v in summed]]
                own = [chars[first, column], hashes[first, column]] if column >= 0 else [np.zeros(len(first), np.int64), np.full(len(first), -1)]
                columns = [table[first, 0] * PART_TURNS + column + 1, hashes[first, column + 1], own[1], reduced[0][wanted], own[0], *[r[wanted] for r in reduced[1:]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["depth", "node", "above", "conv_id", "chars", *values])

    sharded = parts.repartitionByRange("part", "before", "steps", "conv_id")
    found = sharded.mapInArrow(matrices, f"depth long, node long, above long, conv_id long, chars long, {added}")
    sums = [F.sum(v).alias(v) for v in values]
    return found.groupBy("depth", "node").agg(F.min("conv_id").alias("conv_id"), F.first("above").alias("above"), F.first("chars").alias("chars"), *sums)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the prefix trie, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  ``members``
    lists conversations that count even without turns.  Turns are equal when role and
    text are; null counts as empty, and null turn numbers come first.  Rows without a
    conv_id belong to no conversation.  Without conversations there is no node.

    Nodes have conv_id (the smallest member), depth, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves and saved_chars, the characters below and in the node
    that need not be stored again.  The second table has conv_id, depth and ``node``, the
    conv_id of the node.  Openings are told apart by 62-bit hashes.
    """
    parts = staged(conversation_parts(turns, turns.select("conv_id") if members is None else members), "conversation-parts")
    nodes = staged(node_sums(parts.withColumn("n_convs", F.lit(1).cast("long")), ["n_convs"]), "trie-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    own = nodes.join(children, ["depth", "node"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    own = own.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")).withColumn("leaves", (F.col("n_children") == 0).cast("long"))
    own = staged(own, "trie-sums")

    booked = own.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    weighted = parts.join(booked, "conv_id", "left").fillna(0, ["saved", "leaves"])
    below = node_sums(weighted, ["saved", "leaves"]).select("depth", "node", F.col("saved").alias("all_saved"), F.col("leaves").alias("all_leaves"))
    summed = _before(own, "depth", ["saved", "leaves"]).join(below, ["depth", "node"])
    parents = own.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    trie = summed.join(parents, ["depth", "above"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("all_leaves") - F.col("before_leaves")).alias("n_leaves"),
        (F.col("all_saved") - F.col("before_saved")).alias("saved_chars"),
    )
    return trie, _ends(parts).join(nodes.select("depth", "node", F.col("conv_id").alias("first")), ["depth", "node"]).select("conv_id", "depth", F.col("first").alias("node"))


def _ends(parts: DataFrame) -> DataFrame:
    """Depth and hash of each conversation's last node."""
    total: Column = F.aggregate("steps", F.lit(0).cast("decimal(38,0)"), lambda so_far, step: (so_far + step).cast("decimal(38,0)"))
    end = F.struct("part", F.size("steps").alias("turns"), ((F.col("before") + total) % HASH_RANGE).cast("long").alias("node"))
    last = parts.groupBy("conv_id").agg(F.max(end).alias("end"))
    return last.select("conv_id", (F.col("end.part") * PART_TURNS + F.col("end.turns")).alias("depth"), "end.node")
