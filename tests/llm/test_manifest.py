"""Merkle roots and proofs against a tree that is built whole."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from guestlapse.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def whole_tree(nodes):
    """The root, and for each leaf its siblings from the bottom up."""
    below, proofs, at = nodes, [[] for _ in nodes], list(range(len(nodes)))
    while len(below) > 1:
        for i, place in enumerate(at):
            if (place ^ 1) < len(below):
                proofs[i].append(below[place ^ 1])
        below = [h(*below[i : i + 2]) for i in range(0, len(below), 2)]
        at = [place // 2 for place in at]
    return below[0], proofs


@pytest.mark.parametrize("stride", [8, 2])
def test_roots_and_proofs(spark, stride):
    draw = random.Random(stride)
    sizes = {None: 5, "": 1, "de": 2, "en": 33, "fr": 16, "é": 3}
    rows = [(draw.choice([None, *range(50)]), lang, h(lang or "-", str(i)), i) for lang, n in sizes.items() for i in range(n)]
    rows += rows[:2]  # repeated rows have leaves of their own
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, tree int")
    claimed = F.when(F.col("tree") % 3 == 0, F.lit(h("made up"))).otherwise(F.col("leaf"))
    got = manifest.checked(manifest.proofs(leaves.withColumn("claimed", claimed), stride), "claimed").collect()

    order = lambda r: (r[0] is not None, r[0] or 0, r[2])
    trees = {lang: sorted((r for r in rows if r[1] == lang), key=order) for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))}
    subtrees = {lang: whole_tree([r[2] for r in members]) for lang, members in trees.items()}
    root, upper = whole_tree([s[0] for s in subtrees.values()])
    want = []
    for (lang, members), above in zip(trees.items(), upper):
        subroot, proofs = subtrees[lang]
        want += [(*r, subroot, root, h(*proof, *above), r[3] % 3 != 0) for r, proof in zip(members, proofs)]
    found = [(r.doc_id, r.lang, r.leaf, r.tree, r.subroot, r.root, r.proof_sha256, r.folded_root == r.root) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_leaf_digest(spark):
    row = spark.createDataFrame([(7, None, "é:")], "a long, b string, c string")
    assert row.select(manifest.leaf(F.col("a"), F.col("b"), F.col("c"))).first()[0] == h("1:7-3:é:")


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.checked(manifest.proofs(none), "leaf").count() == 0
