"""Remove word sequences that an earlier document already has, found with FM-indexes.

Excerpts that may repeat meet in shards.  A shard is indexed by the Burrows-Wheeler
transform of its words in a wavelet matrix (one bit vector per binary digit of the word
number, with counts per 64 bits).  The windows of its documents are streamed through
backward search together, one word per step; the suffixes left at the end are all
places that have the window, and the smallest document among them decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse.llm.repeats import Windows, covered, keyed, repeated_windows
from guestlapse.llm.staging import extended
from guestlapse.llm.suffix_dedup import suffix_array
from guestlapse.llm.words import SpanHash, chunks, mix, ranges, text_bytes, word_spans

WINDOW = 13


class WaveletMatrix:
    """Counts of any symbol before any position."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(int(symbols.max(initial=0)).bit_length(), 1))):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place after the last level of the symbols before ``at``; its growth from 0 is their number."""
        for bit, packed, counts, zeros in self.levels:
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[at >> 6] + np.bitwise_count(packed[at >> 6] & below)
            at = np.where((symbol >> bit) & 1 == 1, zeros + ones, at - ones)
        return at


class FMIndex:
    def __init__(self, words: np.ndarray, depth: int):
        """``words`` are numbers from 1; 0 separates texts.  Patterns may have ``depth`` words."""
        self.order = suffix_array(words, 1, depth)
        self.matrix = WaveletMatrix(words[self.order - 1])
        number = np.bincount(words)
        self.before = np.cumsum(number) - number
        self.origin = self.matrix.place(np.arange(len(number)), np.zeros(len(number), np.int64))

    def search(self, words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each window, extended backwards from its last word."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(words), np.int64)
        for step in reversed(range(length)):
            word = words[starts + step]
            shift = self.before[word] - self.origin[word]
            low, high = self.matrix.place(word, low) + shift, self.matrix.place(word, high) + shift
        return low, high


def earlier_starts(symbols: np.ndarray, offsets: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Which window starts are also found in a document with a smaller id."""
    number = np.unique(symbols, return_inverse=True)[1] + 1
    excerpt = np.repeat(np.arange(len(owner)), np.diff(offsets))
    spread = np.arange(len(symbols)) + excerpt
    words = np.zeros(len(symbols) + len(owner), np.int64)
    words[spread] = number
    owners = np.full(len(words), np.iinfo(np.int64).max)
    owners[spread] = owner[excerpt]
    index = FMIndex(words, length)
    at = ranges(offsets[:-1], starts)
    low, high = index.search(words, spread[at], length)
    places = np.append(owners[index.order], np.iinfo(np.int64).max)
    smallest = np.minimum.reduceat(places, np.column_stack([low, high]).ravel())[::2] if len(at) else low
    found = np.zeros(len(symbols), bool)
    found[at] = smallest < owner[excerpt[at]]
    return found


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, words = word_spans(data, offsets)
    return mix(SpanHash(data)(starts, ends)), words


def remove_earlier(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word in a run of ``window`` words that a document with a smaller id also has.

    ``text`` becomes the kept words joined by one space, with ``n_words`` and
    ``n_removed``.  Other columns pass through.  Runs are judged on the input.  Null texts
    have no words; a null doc_id is smaller than all others, and rows with equal ids do
    not count as earlier than each other.
    """
    windows = Windows(window, gram=4, earlier=True, symbol=np.uint64, symbols=_words, match=earlier_starts)
    docs = keyed(docs.drop("row", "owner", "spans", "n_words", "n_removed"))
    marked = docs.join(repeated_windows(docs, windows), "row", "left").drop("row", "owner")
    names = [c for c in marked.columns if c not in ("text", "spans")]

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = [t.split() for t in batch.column("text").fill_null("").cast(pa.large_binary()).to_pylist()]
            offsets = np.cumsum([0, *map(len, words)])
            keep = ~covered(batch.column("spans"), offsets, window)
            removed = [int(b - a - keep[a:b].sum()) for a, b in zip(offsets[:-1], offsets[1:])]
            texts = [b" ".join(compress(w, keep[a : a + len(w)].tolist()) if r else w) for w, a, r in zip(words, offsets, removed)]
            added = [pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], *added], [*names, "n_words", "n_removed", "text"])

    return marked.mapInArrow(drop, extended(marked.select(*names), "n_words long, n_removed long, text string"))


def repeated_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat 13-word runs of earlier ones, and what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_earlier(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
