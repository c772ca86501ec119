"""Remove byte strings that occur more than once, found with suffix arrays.

Excerpts that may repeat meet in shards.  A shard's suffix array comes from
Larsson-Sadakane refinement (only groups that are still equal are sorted again, by the
rank of what follows), and Kasai's method gives the common prefix of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse.llm.repeats import Windows, covered, keyed, repeated_windows
from guestlapse.llm.staging import extended
from guestlapse.llm.words import chunks, ranges, text_bytes

LENGTH = 400


def _heads(symbols: np.ndarray) -> np.ndarray:
    """The next eight bytes from every position as one number (zeros after the end)."""
    padded = np.concatenate([symbols, np.zeros(8, np.uint8)]).astype(np.uint64)
    heads = np.zeros(len(symbols), np.uint64)
    for i in range(8):
        heads = (heads << np.uint64(8)) | padded[i : i + len(symbols)]
    return heads


def suffix_array(heads: np.ndarray, known: int, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` symbols.

    ``heads`` has a number per position that orders the next ``known`` symbols.
    """
    n = len(heads)
    # Of equals the last comes first: a suffix that ends sooner is the smaller one.
    order = (n - 1 - np.argsort(heads[::-1], kind="stable")).astype(np.int32)
    rank = np.zeros(n + 1, np.int32)

    def split(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rank sorted ``places`` by the first place of their key; returns those not alone."""
        fresh = np.ones(len(places), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        group = np.maximum.accumulate(np.where(fresh, np.arange(len(places), dtype=np.int32), np.int32(0)))
        rank[order[places]] = places[group] + 1
        alone = fresh & np.append(fresh[1:], True)
        return places[~alone]

    open_places = split(np.arange(n, dtype=np.int32), heads[order])
    while len(open_places) and known < depth:
        at = order[open_places]
        keys = (rank[at].astype(np.int64) << 32) | rank[np.minimum(at + known, n)]
        turn = np.argsort(keys, kind="stable")
        order[open_places] = at[turn]
        open_places, known = split(open_places, keys[turn]), 2 * known
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, offsets: np.ndarray, most: int) -> np.ndarray:
    """Common prefix (up to ``most`` bytes) of each suffix with the one before it in order.

    Kasai's walk in text order: the next suffix shares at least one byte less with its
    neighbour than this one, which holds only if ``order`` is that of whole suffixes.  All
    excerpts are walked side by side.
    """
    n = len(symbols)
    heads, padded = _heads(symbols), np.append(symbols, np.uint8(0))
    heads = np.append(heads, np.uint64(0))
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    shared, held = np.zeros(n, np.int32), np.zeros(len(offsets) - 1, np.int64)
    lengths = np.diff(offsets)
    by_length = np.argsort(-lengths, kind="stable")
    for step in range(int(lengths.max(initial=0))):
        live = by_length[: np.searchsorted(-lengths[by_length], -step, "left")]
        at = offsets[live] + step
        other, reach = before[at], np.maximum(held[live] - 1, 0)
        for values, stride in ((heads, 8), (padded, 1)):
            going = np.flatnonzero((other >= 0) & (reach < most))
            while len(going):
                a, b = at[going] + reach[going], other[going] + reach[going]
                inside = np.maximum(a, b) + stride <= n
                going = going[inside & (values[np.minimum(a, n)] == values[np.minimum(b, n)])]
                reach[going] += stride
                going = going[reach[going] < most]
        held[live] = np.where(other >= 0, np.minimum(reach, most), 0)
        shared[at] = held[live]
    return shared


def repeated_starts(symbols: np.ndarray, offsets: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Which window starts have their ``length`` bytes in common with another window start.

    Suffixes that begin near an excerpt's end run on into the next one, so only the
    starts proper count among suffixes with a common prefix.
    """
    order = suffix_array(_heads(symbols), 8, len(symbols))
    group = np.cumsum(common_prefixes(symbols, order, offsets, length)[order] < length, dtype=np.int32)
    wanted = np.zeros(len(symbols), bool)
    wanted[ranges(offsets[:-1], starts)] = True
    number = np.bincount(group[wanted[order]], minlength=len(symbols) + 1)
    repeated = np.zeros(len(symbols), bool)
    repeated[order] = number[group] > 1
    return repeated & wanted


def whole_text(kept: Column) -> Column:
    """Bytes left after a removal as text, without the remains of characters that were cut."""
    return F.translate(F.make_valid_utf8(kept.cast("string")), "\ufffd", "")


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, offsets


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts anywhere else.

    ``text`` becomes the binary column ``kept``, with ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs of removed bytes).  Other columns pass through.  Strings are judged
    on the input, so all copies go, the first one too.  Null texts count as empty.
    """
    windows = Windows(length, gram=32, earlier=False, symbol=np.uint8, symbols=_bytes, match=repeated_starts)
    docs = keyed(docs.drop("row", "owner", "spans", "kept", "n_bytes", "n_removed", "n_spans"))
    marked = docs.join(repeated_windows(docs, windows), "row", "left").drop("row", "owner")
    names = [c for c in marked.columns if c not in ("text", "spans")]

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = text_bytes(batch.column("text"))
            gone = covered(batch.column("spans"), offsets, length)
            kept, removed, runs = [], [], []
            for a, b in zip(offsets[:-1], offsets[1:]):
                part = gone[a:b]
                kept.append(data[a:b][~part].tobytes())
                removed.append(int(part.sum()))
                runs.append(int(np.count_nonzero(part[1:] & ~part[:-1]) + part[:1].sum()))
            added = [pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], *added], [*names, "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.mapInArrow(drop, extended(marked.select(*names), "n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 400 bytes, and what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
