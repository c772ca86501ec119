"""Removal of repeated strings and word runs, against direct searches over small texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from guestlapse.llm import index_dedup, repeats, staging, suffix_dedup


def corpus():
    """Made-up texts: a passage many share, copies, near copies, a periodic text and odd rows."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, long = text(40), text(300)
    rows = [(i, f"{text(draw.randint(0, 30))} {passage}\n{text(20)}") for i in range(30)]
    rows += [(100 + i, long) for i in range(3)] + [(110, long[:400] + text(9)), (111, "ha " * 200)]
    rows += [(112, None), (113, ""), (114, " \t"), (None, text(30)), (None, passage), (115, text(50)), (115, text(50))]
    return rows + [rows[0], rows[-1]]


def removed_bytes(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    number = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for (doc, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if number[t[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int(np.count_nonzero(gone[:-1] & ~np.append(False, gone[:-2]))) if t else 0
        yield doc, len(t), int(gone.sum()), runs, bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])


@pytest.mark.parametrize("shard", [4096, 3])
def test_repeated_strings(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_EXCERPTS", shard)
    rows = corpus()
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 60)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()]
    assert Counter(got) == Counter(removed_bytes(rows, 60))


def kept_words(rows):
    words = [((-1 if d is None else d), (t or "").split()) for d, t in rows]
    first = {}
    for d, w in words:
        for i in range(len(w) - 12):
            first[tuple(w[i : i + 13])] = min(d, first.get(tuple(w[i : i + 13]), d))
    want = []
    for (doc, _), (d, w) in zip(rows, words):
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < d for j in range(i, i + 13)}
        want.append((doc, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return want


def twice_in_a_document():
    """Made-up pairs: the later document has a paragraph twice, the earlier one a passage of it."""
    draw = random.Random(8)
    text = lambda n: [f"w{draw.randint(0, 99999)}" for _ in range(n)]
    rows = []
    for i in range(20):
        passage = text(30)
        paragraph = text(15) + passage + text(15)
        rows += [(i, " ".join(text(20) + passage + text(20))), (100 + i, " ".join(paragraph + text(9) + paragraph))]
    return rows


@pytest.mark.parametrize("shard", [4096, 3, 1])
@pytest.mark.parametrize("rows", [corpus(), twice_in_a_document()], ids=["corpus", "twice"])
def test_word_runs_of_earlier_documents(spark, monkeypatch, shard, rows):
    monkeypatch.setattr(repeats, "SHARD_EXCERPTS", shard)
    want = kept_words(rows)
    got = index_dedup.remove_earlier(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == Counter(want)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, row string, kept int")
    assert suffix_dedup.remove_repeats(empty).count() == 0
    assert index_dedup.remove_earlier(empty).count() == 0


def test_repeated_starts_in_excerpts_that_share_more_than_a_window():
    draw = random.Random(4)
    text = lambda n: bytes(draw.choices(b"ab", k=n))
    parts = []
    for _ in range(300):
        middle = text(40)
        parts += [text(draw.randint(0, 8)) + middle + text(9) for _ in range(2)]
    number = Counter(p[i : i + 20] for p in parts for i in range(len(p) - 19))
    want = [i < len(p) - 19 and number[p[i : i + 20]] > 1 for p in parts for i in range(len(p))]
    offsets, starts = np.cumsum([0, *map(len, parts)]), np.array([len(p) - 19 for p in parts])
    got = suffix_dedup.repeated_starts(np.frombuffer(b"".join(parts), np.uint8), offsets, starts, np.arange(len(parts)), 20)
    assert got.tolist() == want


@pytest.mark.parametrize("text", [b"banana bandana banana" * 3, b"a\0\0b" + b"\0" * 20])
def test_suffix_array_sorts_all_suffixes(text):
    text = np.frombuffer(text, np.uint8)
    order = suffix_dedup.suffix_array(suffix_dedup._heads(text), 8, len(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tobytes())


def test_leftmost_minima():
    values = np.random.default_rng(1).integers(0, 9, 200).astype(np.uint64) << np.uint64(20)
    assert repeats.leftmost_minima(values, 7).tolist() == [i + int(np.argmin(values[i : i + 7])) for i in range(194)]


def test_workers_get_few_megabytes_at_once(spark):
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"]) for batch in batches)
    texts = spark.range(0, 600, 1, 1).select(F.repeat(F.lit("0123456789"), 4000).alias("text"))
    before = spark.conf.get(staging.BATCH_SETTING)
    got = staging.staged(texts.mapInArrow(sizes, "size long"), "batch-sizes").agg(F.max("size"), F.sum("size")).first()
    assert got[0] < 2 * staging.BATCH_BYTES < 600 * 40000 <= got[1]
    assert spark.conf.get(staging.BATCH_SETTING) == before
