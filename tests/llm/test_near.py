"""Near-duplicate texts and vectors against all pairs of small tables."""

import random

import numpy as np
import pytest

from guestlapse.llm import vectors


def smallest_reachable(keys, linked):
    label = dict(zip(range(len(keys)), keys))
    for _ in keys:
        for i in label:
            for j in label:
                if linked(i, j):
                    label[i] = label[j] = min(label[i], label[j])
    return [label[i] for i in range(len(keys))]


def test_vector_links(spark):
    draw = np.random.default_rng(2)
    centre = draw.standard_normal((6, 16))
    rows = [(centre[i % 6] + 0.12 * draw.standard_normal(16)).tolist() for i in range(90)]
    rows += [rows[0], rows[0], [2 * x for x in rows[1]], None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    good = [r is not None and None not in r and bool(np.isfinite(r).all()) and any(r) for r in rows]
    unit = [np.array(r) / np.linalg.norm(r) if g else None for r, g in zip(rows, good)]
    near = lambda i, j: i != j and good[i] and good[j] and unit[i] @ unit[j] >= 0.95
    component = smallest_reachable(range(len(rows)), near)
    want = {i: (sum(near(i, j) for j in range(len(rows))), component[i], component[i] == i) for i in range(len(rows))}
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(table, recall=0.999999).collect()}
    assert got == want
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_vectors_of_each_length_link(spark):
    draw = np.random.default_rng(6)
    pairs = [draw.standard_normal(n) for n in (3, 16, 16, 5, 16, 5)]
    rows = [(2 * i + j, (v * (1 + j) + 0.001 * j).tolist()) for i, v in enumerate(pairs) for j in range(2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table, cosine=0.999).collect()}
    assert got == {i: (1, i // 2 * 2) for i in range(12)}
