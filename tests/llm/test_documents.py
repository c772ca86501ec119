"""Archives, packing, mixing, fingerprints and the two text classifiers."""

import base64
import hashlib
import os
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from guestlapse.llm import language, mixing, packing, quality, spotsigs, warc
from guestlapse.session import run_dir


def test_archive_round_trip(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\n\r\n", "<p>é</p>", "b"]
    urls = ["http://a/1", None, "http://a/x y\r\nInjected: 1", "u", "u", "u", "v"]
    pages = spark.createDataFrame(list(zip([1, 2, 3, 4, 5, 6, None], urls, html)), "page_id long, url string, html string")
    path = run_dir(spark, "warc")
    warc.write_archive(warc.resolve_revisits(warc.captures(pages)), path)
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    rows = warc.join_originals(warc.read_archive(spark, path, payloads=False)).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    refers = {1: 6, 2: 6, 3: 4}
    want = {}
    for page, text in zip([1, 2, 3, 4, 5, 6, None], html):
        text = text or ""
        want[page] = (len(text.encode()), digest(text), "revisit" if page in refers else "response", refers.get(page))
    assert got == want
    kept = {r.page_id: r.payload for r in warc.read_archive(spark, path).collect()}
    assert bytes(kept[5]).decode() == html[4] and kept[1] is None


def test_payloads_with_blank_lines(spark):
    html = ["\r\n" * 2, "\r\n" * 5, "\r" + "\r\n" * 2 + "x", "a" + "\r\n" * 2, "\r\n\r", "", "\r\n\r\nWARC/1.1\r\n" * 20_000, "\r\n\r\r\n\r\n" * 30_000]
    pages = spark.createDataFrame(list(enumerate(["u"] * len(html))), "page_id long, url string")
    pages = pages.join(spark.createDataFrame(list(enumerate(html)), "page_id long, html string"), "page_id").coalesce(2)
    path = run_dir(spark, "warc")
    warc.write_archive(warc.resolve_revisits(warc.captures(pages)), path, records_per_file=3)
    assert {r.page_id: bytes(r.payload).decode() for r in warc.read_archive(spark, path).collect()} == dict(enumerate(html))
    empty = run_dir(spark, "warc")
    warc.write_archive(warc.resolve_revisits(warc.captures(pages.limit(0))), empty)
    assert warc.read_archive(spark, empty).count() == 0


def test_short_payloads_are_not_resolved(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    kinds = {r.page_id: r.record_type for r in warc.resolve_revisits(warc.captures(pages), min_bytes=3).collect()}
    assert kinds == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    texts = ["", None, "One, two... THREE's a.b 12.5", "word " * 300, "naïve café <|endoftext|> x", "tail."] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(docs, packing.tokenizer_path(), capacity=64, keep_ids=True)
    placed = packing.pack(pieces, capacity=64)
    tokens = Tokenizer.from_file(packing.tokenizer_path())
    want = {i: tokens.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    got = {i: [] for i in want}
    total = 0
    for row in packing.packed_sequences(placed).collect():
        ids, end = np.frombuffer(bytes(row.ids), "<u4"), 0
        for span in row.spans:
            assert span.offset == end
            end += span.length
            got[span.doc_id].append((span.start, ids[span.offset : end].tolist()))
        assert end == len(ids) <= 64
        total += 1
    assert {i: sum((part for _, part in sorted(parts)), []) for i, parts in got.items()} == want
    assert total <= -(-sum(map(len, want.values())) // 64) + 2
    assert all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) for r in pieces.collect())
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_many_different_words_take_little_memory():
    # Half a million made-up words, measured in a process of their own, whose peak is not that of other tests.
    code = """
import resource
import pyarrow as pa
from guestlapse.llm import packing
peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss >> 10
words = packing.WordTokens(packing.tokenizer_path())
words.encode(pa.array(["one two"]))
before = peak()
for turn in range(5):
    texts = [" ".join(f"w{turn}x{i:x}" for i in range(start, start + 1000)) for start in range(0, 100_000, 1000)]
    ids, offsets = words.encode(pa.array(texts))
    for text, a, b in list(zip(texts, offsets, offsets[1:]))[::50]:
        assert ids[a:b].tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
print(peak() - before)
"""
    root = os.path.dirname(os.path.dirname(packing.__file__))
    run = subprocess.run([sys.executable, "-c", code], cwd=os.path.dirname(root), capture_output=True, text=True, check=True)
    assert int(run.stdout) < 120


def test_best_fit_runs_fill_gaps():
    lengths = Counter(np.random.default_rng(4).integers(1, 101, 5000).tolist())
    used = {}
    ranked = sorted(lengths.elements(), reverse=True)
    runs = packing.best_fit_runs(lengths, 100)
    for rank, length in enumerate(ranked):
        first_rank, sequence, each, offset, of = runs[np.searchsorted(runs[:, 0], rank, "right") - 1]
        row, slot = divmod(rank - first_rank, each)
        assert of == length
        used.setdefault(sequence + row, []).append((offset + slot * length, length))
    for parts in used.values():
        ends = [0, *np.cumsum([p[1] for p in sorted(parts)])]
        assert [p[0] for p in sorted(parts)] == ends[:-1] and ends[-1] <= 100
    assert len(used) <= 1.01 * sum(ranked) / 100 + 1


def test_mixture_targets(spark):
    rows = [(i, "word " * (i % 7 + 1), s) for i, s in enumerate(["a"] * 600 + ["b"] * 20 + ["c"] * 300 + [None] * 300)]
    docs = spark.createDataFrame(rows + [(9999, None, "d")], "doc_id long, text string, source string")
    mixed = mixing.mixture(docs).cache()
    size, target, taken = {}, {}, Counter()
    for r in mixed.collect():
        size[r.source], target[r.source] = r.source_size, r.target
        taken[r.source] += r.copies * r.size
        assert r.copies <= 3
    # b is capped at three times its words; a, c and null share the rest by 1 : 3 : 2; d is empty.
    left = sum(size.values()) - 3 * size["b"]
    assert target["b"] == 3 * size["b"] and target["d"] == 0
    for source, weight in (("a", 1), ("c", 3), (None, 2)):
        assert target[source] == pytest.approx(left * weight / 6)
        assert abs(taken[source] - target[source]) < 0.01 * target[source]
    assert mixing.emit(mixed).count() == sum(r.copies for r in mixed.collect())
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_anchors_with_punctuation(spark):
    texts = ["rooms face the sea view of old towns", "Rooms face (THE!!) sea view, \"of,\" old -- towns..."]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(spotsigs.signatures(F.col("text"))).collect()]
    assert got[0] == got[1] and len(got[0]) == 3


def test_likeness_threshold(spark):
    sets = spark.createDataFrame([([1, 2, 3, 4], [1, 2, 3, 4, 5]), ([1], [1, 2, 3, 4, 5])], "a array<long>, b array<long>")
    got = [tuple(r) for r in sets.select(spotsigs.likeness(F.col("a"), F.col("b")), spotsigs.likeness(F.col("a"), F.col("b"), 0.8)).collect()]
    assert got == [(0.8, 0.8), (0.2, 0.0)]


@pytest.fixture
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_languages(spark, tables):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = [r for r in language.predicted_languages_job(spark, tables).collect() if r.held_out]
    assert len(held) > 150 and np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "12 !", "y"), (3, "", None)], "doc_id long, text string, lang string")
    assert language.fit(docs.limit(0)) is None
    model = language.fit(spark.createDataFrame([(1, "the cat", "en"), (2, "der hund", "de")], "doc_id long, text string, lang string"))
    assert {(r.lang_pred, r.score) for r in language.identify(docs, model).collect()} == {("und", 0.0)}


def test_held_out_quality(spark, tables):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    held = [r for r in quality.document_quality_job(spark, tables).collect() if r.held_out and r.doc_id in truth]
    assert len(held) > 50 and np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.9


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Some text.\nSome text.\n")], "doc_id long, text string")
    stats = quality.with_statistics(docs)
    assert {r.doc_id: (r.words, r.distinct_lines) for r in stats.collect()} == {1: (0, 1), 2: (0, 1), 3: (4, 0.5)}
    score = quality.fit(stats.withColumn("quality", F.lit(1)).limit(0))
    assert [r[0] for r in stats.select(score).collect()] == [0.5] * 3
