"""A Merkle tree over documents: one digest for the data, and a proof for every document.

Each language has a binary tree over its documents in order of doc_id; the roots of these
trees, in order of language, are the leaves of the tree whose root stands for all data.
A node is the SHA-256 of its children's digests.

Only every eighth level is stored.  Building folds aligned subtrees of 256 nodes, each
within one task.  Proofs are extracted from the top down: the interior nodes of a subtree
are computed again from its stored descendants, their siblings go into the paths of
these descendants, and the nodes are dropped.  A stopped run loses one stored level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlapse.llm.blocks import whole_blocks
from guestlapse.llm.staging import extended, staged
from guestlapse.operators.ranking import with_position

STRIDE = 8  # levels from one stored level to the next
LEFT, RIGHT, ALONE = "<>="  # where the sibling of a node stands


def leaf(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, ":" and its text, null as "-"."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def subtree(nodes: list[str], size: int, stride: int) -> list[list[str]]:
    """The levels above a block of nodes, up to the next stored one or the root.

    ``size`` is the number of nodes that the whole tree has on the level of the block.
    """
    levels = [nodes]
    for _ in range(min(stride, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def path(levels: list[list[str]], place: int) -> str:
    """Siblings of a node from its own level to the top, each after the side on which it stands."""
    steps = []
    for nodes in levels[:-1]:
        beside = place ^ 1
        steps.append(ALONE if beside >= len(nodes) else (LEFT if beside < place else RIGHT) + nodes[beside])
        place >>= 1
    return "".join(steps)


def siblings(steps: str) -> list[tuple[str, str]]:
    """The (side, digest) pairs of a path; the digest is empty for a node without a sibling."""
    out, i = [], 0
    while i < len(steps):
        n = 1 if steps[i] == ALONE else 65
        out.append((steps[i], steps[i + 1 : i + n]))
        i += n
    return out


def fold(node: str, steps: str) -> str:
    """The root that a digest leads to along a path."""
    return reduce(lambda at, s: digest(s[1] + at if s[0] == LEFT else at + s[1]), siblings(steps), node)


def _blocks(rows: DataFrame) -> DataFrame:
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def stored_levels(nodes: DataFrame, stride: int) -> list[DataFrame]:
    """The stored levels from the leaves up; the last one holds at most the root of each tree.

    ``nodes`` has tree, place (from 0), node and ``size``, the number of nodes of its
    tree on this level.  A tree ends on the level on which its size is 1.
    """

    def raised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_blocks(batches, ("tree", "block")):
            last = np.unique(ends)
            first = np.concatenate([[0], last[:-1]])
            node, size = table.column("node").to_pylist(), table.column("size").to_numpy()[first]
            tops = [subtree(node[a:b], int(n), stride)[-1][0] for a, b, n in zip(first, last, size)]
            head = table.take(pa.array(first))
            sizes = -(-size // (1 << stride))
            yield pa.RecordBatch.from_arrays([head["tree"].combine_chunks(), head["block"].combine_chunks(), pa.array(tops), pa.array(sizes)], ["tree", "place", "node", "size"])

    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        below = levels[-1].where("size > 1").select("tree", F.shiftright("place", stride).alias("block"), "place", "node", "size")
        levels.append(staged(_blocks(below).mapInArrow(raised, "tree long, place long, node string, size long"), "tree-level"))
        largest = -(-largest // (1 << stride))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    tops = [level.where("size = 1").select("tree", "node") for level in levels]
    return reduce(DataFrame.unionByName, tops)


def with_paths(levels: list[DataFrame], above: DataFrame, stride: int) -> DataFrame:
    """The leaves of ``levels`` with their ``path``; ``above`` has the ``path`` of each tree's root."""

    def proven(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first row of a block is its parent, with the rest of the path.
        for table, ends in whole_blocks(batches, ("tree", "block")):
            place, size = table.column("place").to_numpy(), table.column("size").to_numpy()
            node, rest = table.column("node").to_pylist(), table.column("path").to_pylist()
            paths = list(rest)
            for top in np.flatnonzero(place < 0):
                block = subtree(node[top + 1 : ends[top]], int(size[top + 1]), stride)
                for i in range(top + 1, ends[top]):
                    paths[i] = path(block, i - top - 1) + rest[top]
            done = table.set_column(table.schema.get_field_index("path"), "path", pa.array(paths, pa.string()))
            yield from done.filter(pa.array(place >= 0)).to_batches()

    known = None
    for level in reversed(levels):
        roots = level.where("size = 1").join(above, "tree")
        if known is not None:
            block = level.where("size > 1").withColumn("block", F.shiftright("place", stride)).withColumn("path", F.lit(None).cast("string"))
            parents = known.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "path")
            rows = _blocks(block.unionByName(parents, allowMissingColumns=True))
            roots = rows.mapInArrow(proven, rows.schema).drop("block").unionByName(roots)
        known = roots if level is levels[0] else staged(roots, "tree-paths")
    return known


def proofs(leaves: DataFrame, stride: int = STRIDE) -> DataFrame:
    """Add subroot (the language's root), root and path to every leaf.

    ``leaves`` has doc_id, lang and ``leaf``, a digest.  Other columns pass through,
    whatever their names; those named like the added ones are replaced.  Null languages
    are one language, the first; null ids come first, and rows that share an id stand in
    order of their leaves.  An empty table has no root and gives an empty result.
    """
    kept = F.struct(*[c for c in leaves.columns if c not in ("subroot", "root", "path")])
    rows = leaves.select("lang", "doc_id", "leaf", kept.alias("kept"))
    ordered = with_position(rows, [F.col("lang"), F.col("doc_id"), F.col("leaf")], name="number")
    languages = ordered.groupBy("lang").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    languages = staged(with_position(languages, [F.col("first")], name="tree"), "languages")
    known = languages.select(F.col("lang").alias("_lang"), "tree", "first", "size")
    placed = ordered.join(known, F.col("lang").eqNullSafe(F.col("_lang")))
    placed = placed.select("tree", (F.col("number") - F.col("first")).alias("place"), F.col("leaf").alias("node"), "size", "kept")
    levels = stored_levels(staged(placed, "leaves"), stride)

    one = F.lit(0).cast("long").alias("tree")
    subroots = staged(_roots(levels), "subroots")
    tops = subroots.select(one, (F.col("tree") - 1).alias("place"), "node", F.lit(subroots.count()).cast("long").alias("size"))
    top_levels = stored_levels(tops, stride)
    upper = with_paths(top_levels, _roots(top_levels).select("tree", F.lit("").alias("path")), stride)
    upper = staged(upper.select((F.col("place") + 1).alias("tree"), F.col("node").alias("subroot"), "path"), "subroot-paths")
    root = _roots(top_levels).select(F.col("node").alias("root"))
    whole = staged(upper.select("tree", "subroot").crossJoin(F.broadcast(root)), "roots")
    return with_paths(levels, upper.select("tree", "path"), stride).join(whole, "tree").select("kept.*", "subroot", "root", "path")


def checked(proven: DataFrame, claimed: str) -> DataFrame:
    """Add ``proof_sha256``, the digest of a path's siblings, and ``folded_root``, to which the leaf ``claimed`` leads."""

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            proof = [digest("".join(s for _, s in siblings(p))) for p in paths]
            root = [fold(node, p) for node, p in zip(batch.column(claimed).to_pylist(), paths)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(proof, pa.string()), pa.array(root, pa.string())], [*batch.schema.names, "proof_sha256", "folded_root"])

    proven = proven.drop("proof_sha256", "folded_root")
    return proven.mapInArrow(folded, extended(proven, "proof_sha256 string, folded_root string"))
