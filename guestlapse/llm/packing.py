"""Pack tokenized documents into sequences of a fixed capacity by best fit.

Pieces of documents are range-sorted by length, longest first.  Packing proceeds in
steps, one per length: all pieces of that length look up the smallest gaps that still
hold them (their successors in the sorted gaps), the n-th piece takes the n-th place,
the gaps shrink, and pieces without a gap open new sequences.  Pieces of one length are
interchangeable, so a step works on runs of equal gaps and needs only the number of
pieces per length; the pieces themselves find their place by their rank.
"""

from __future__ import annotations

import bisect
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse.llm.staging import extended, staged
from guestlapse.llm.words import chunks, ranges
from guestlapse.operators.ranking import with_position

CAPACITY = 4096
END_OF_TEXT = 1
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens:
    """Token ids of texts, encoding every different word once.

    For tokenizers that drop white space and never merge across it, nor across the
    boundary between an ASCII letter and a full stop or comma.
    """

    MOST_WORDS = 400_000
    AT_ONCE = 4096  # words given to the tokenizer, whose results are far larger than the ids

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.starts = array("I"), array("q", [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the n + 1 offsets of each text's ids."""
        if len(self.known) > self.MOST_WORDS:
            self._forget()
        spaced = pc.replace_substring_regex(texts.fill_null("").cast(pa.large_string()), r"([A-Za-z])([.,])", r"\1 \2")
        split = pc.ascii_split_whitespace(spaced)
        words = split.flatten().dictionary_encode()
        place = np.array(pc.index_in(words.dictionary, value_set=self.known).fill_null(-1), np.int64)
        unknown = place < 0
        fresh = words.dictionary.filter(pa.array(unknown))
        for first in range(0, len(fresh), self.AT_ONCE):
            some = fresh.slice(first, self.AT_ONCE).to_pylist()
            for found in self.tokenizer.encode_batch_fast(some, add_special_tokens=False):
                self.ids.extend(found.ids)
                self.starts.append(len(self.ids))
        place[unknown] = np.arange(len(self.known), len(self.known) + len(fresh))
        self.known = pa.concat_arrays([self.known, fresh])
        of_word, starts = place[words.indices.to_numpy()], np.asarray(self.starts)
        lengths = starts[of_word + 1] - starts[of_word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.asarray(self.ids)[ranges(starts[of_word], lengths)]
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT, keep_ids: bool = False) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Only documents longer than that are cut.  A null or empty text is the end id alone.
    ``ids_crc32`` is taken over the ids as little-endian 32-bit numbers, which
    ``keep_ids`` adds as the binary column ``ids``.  Repeated rows give repeated pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = None
        for batch in chunks(batches, most=2 << 20):
            words = words or WordTokens(tokenizer)
            ids, offsets = words.encode(batch.column("text"))
            rows: list[tuple] = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for n, start in enumerate(range(0, len(whole), capacity)):
                    piece = whole[start : start + capacity].tobytes()
                    rows.append((doc, n, start, len(piece) // 4, zlib.crc32(piece), piece))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(columns if keep_ids else columns[:-1], names if keep_ids else names[:-1])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA + (", ids binary" if keep_ids else ""))


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for pieces ranked by falling length: rows of first rank, first sequence, pieces
    per sequence, first offset and length.

    ``counts`` has the number of pieces of each length, so there are at most
    ``capacity`` steps whatever the number of documents.
    """
    gaps: list[int] = []  # the gap sizes that some sequence has, in order
    open_runs: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of (first sequence, number of sequences)
    placed, rank, opened = [], 0, 0

    def keep(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in open_runs:
                bisect.insort(gaps, gap)
            open_runs.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap], gaps[at]
            else:
                gap, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = gap // length
            full, rest = min(number, left // each), 0
            if full < number:
                rest = left - full * each
            placed.append((rank, first, each, capacity - gap, length))
            taken = full * each + rest
            rank, left = rank + taken, left - taken
            keep(gap - each * length, first, full)
            if full < number:
                keep(gap - rest * length, first + full, 1)
                keep(gap, first + full + 1, number - full - 1)
    return np.array(placed, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, start, length and any others).

    Every sequence is filled from 0 without holes and never beyond ``capacity``.  Pieces
    of equal length are placed by doc_id and start, so reruns agree but for repeated rows.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = pieces.sparkSession.sparkContext.broadcast(best_fit_runs(counts, capacity))
    pieces = pieces.drop("sequence_id", "offset")
    ranked = with_position(pieces, [F.col("length").desc(), F.col("doc_id"), F.col("start")], name="_rank")
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of, first, each, base, length = runs.value.T
        for batch in batches:
            rank = batch.column("_rank").to_numpy() - 1
            run = np.searchsorted(rank_of, rank, "right") - 1
            row, slot = np.divmod(rank - rank_of[run], each[run])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(first[run] + row), pa.array(base[run] + slot * length[run])],
                [*names, "sequence_id", "offset"],
            )

    return ranked.select(*names, "_rank").mapInArrow(place, extended(pieces, "sequence_id long, offset long"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: ids in order, and which part of which document lies where."""
    part = F.struct("offset", "doc_id", "piece", "start", "length", "ids")
    parts = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    spans = F.transform("parts", lambda p: p.dropFields("ids"))
    return parts.select("sequence_id", joined.alias("ids"), spans.alias("spans"))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(staged(token_pieces(docs, tokenizer_path()), "pieces"))
