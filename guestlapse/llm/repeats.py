"""Find windows of a fixed number of symbols that occur more than once in a corpus.

Comparing every window with every other is out of reach, so windows are led together by
seeds.  A window's seed is the gram with the smallest hash inside it (the leftmost of
equals).  Equal windows have equal seeds, and neighbouring windows mostly share theirs,
so a text is a short list of runs: a seed, the window starts that have it, and a hash of
the excerpt that these windows cover.

* A seed that occurs once has no repeated window.
* Equal excerpts repeat all their windows; hashes settle this.
* What is left are seeds with different excerpts, the edges of repeated passages.  Each
  different excerpt is sent once to the shard of its seed, where an index finds the
  repeated windows; they hold for every place that has the excerpt.
* A seed with very many different excerpts is not left to one shard: its windows are
  grouped by their hashes over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlapse.llm.blocks import whole_blocks
from guestlapse.llm.staging import staged
from guestlapse.llm.words import SpanHash, chunks, mix, ranges, text_bytes

INDEX_BITS = 9
SHARD_EXCERPTS = 4096  # most excerpts of one seed that a shard takes
INDEXED_EXCERPTS = 1024  # excerpts of further seeds are indexed together up to here


@dataclass(frozen=True)
class Windows:
    """What a symbol is, and how windows of symbols are compared.

    ``symbols`` turns bytes and text offsets into symbols (bytes or 64-bit numbers) and
    their offsets.  ``match`` gets a shard's symbols, the offsets of its excerpts, each
    excerpt's number of window starts and its owner, and says which symbols start a
    repeated window.  With ``earlier``, a window only counts as repeated if a document
    with a smaller id has it.
    """

    length: int
    gram: int
    earlier: bool
    symbol: type[np.generic]
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    match: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in each window of ``width`` (at most 512) values."""
    n = len(hashes) - width + 1
    low = np.uint64((1 << INDEX_BITS) - 1)
    padded = np.full(-(-len(hashes) // width) * width, np.uint64(2**64 - 1))
    padded[: len(hashes)] = hashes | low
    padded = padded.reshape(-1, width) - low + np.arange(width, dtype=np.uint64)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()[width - 1 : width - 1 + n]
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    shift = np.uint64(INDEX_BITS)
    start = np.arange(n)
    later = (ahead >> shift) < (behind >> shift)
    block = np.where(later, start + width - 1, start) // width * width
    return block + (np.where(later, ahead, behind) & low).astype(np.int64)


def seed_runs(symbols: np.ndarray, offsets: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """First and last window start, seed, excerpt hash and text number of each run."""
    length, gram = windows.length, windows.gram
    if len(symbols) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64))
    span = SpanHash(symbols)
    place = np.arange(len(symbols) - gram + 1)
    hashes = mix(span(place, place + gram))
    seed_at = leftmost_minima(hashes, length - gram + 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(owner[: len(seed_at)] == owner[length - 1 :])
    at = seed_at[starts]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (np.diff(at) != 0) | (np.diff(starts) != 1)
    edge = np.flatnonzero(fresh)
    first = starts[edge]
    last = starts[np.append(edge[1:], len(starts))[: len(edge)] - 1]
    excerpt = mix(span(first, last + length) + (last - first).astype(np.uint64))
    return first, last, hashes[at[edge]], excerpt, owner[first]


def _runs(docs: DataFrame, windows: Windows) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            symbols, offsets = windows.symbols(*text_bytes(batch.column("text")))
            first, last, seed, excerpt, text = seed_runs(symbols, offsets, windows)
            row, owner = (batch.column(c).to_numpy()[text] for c in ("row", "owner"))
            first, last = (first - offsets[text]).astype(np.int32), (last - offsets[text]).astype(np.int32)
            columns = [row, owner, first, last, seed.astype(np.int64), excerpt.astype(np.int64)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["row", "owner", "first", "last", "seed", "excerpt"])

    return docs.mapInArrow(find, "row long, owner long, first int, last int, seed long, excerpt long")


def _excerpts(texts: DataFrame, windows: Windows) -> DataFrame:
    """Symbols of the excerpts listed in ``cuts`` of each text, and their number of window starts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            symbols, offsets = windows.symbols(*text_bytes(batch.column("text")))
            cuts = batch.column("cuts")
            text = np.repeat(np.arange(len(batch)), cuts.value_lengths().to_numpy())
            flat = cuts.flatten()
            first, last = (flat.field(c).to_numpy() for c in ("first", "last"))
            begin = offsets[text] + first
            parts = [symbols[a:b].tobytes() for a, b in zip(begin, offsets[text] + last + windows.length)]
            columns = [flat.field("seed"), flat.field("excerpt"), batch.column("owner").take(pa.array(text)), pa.array(last - first + 1), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["seed", "excerpt", "owner", "starts", "symbols"])

    return texts.mapInArrow(cut, "seed long, excerpt long, owner long, starts int, symbols binary")


def _unpacked(table: pa.Table, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    parts = table.column("symbols").to_pylist()
    size = np.dtype(windows.symbol).itemsize
    return np.frombuffer(b"".join(parts), windows.symbol), np.cumsum([0, *[len(p) // size for p in parts]])


def _matched(excerpts: DataFrame, windows: Windows) -> DataFrame:
    """Runs of repeated window starts in each excerpt, found by the index of each shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_blocks(batches, by=("seed",), at_least=INDEXED_EXCERPTS):
            symbols, offsets = _unpacked(table, windows)
            seed, excerpt, owner, starts = (table.column(c).to_numpy() for c in ("seed", "excerpt", "owner", "starts"))
            hit = np.flatnonzero(windows.match(symbols, offsets, starts, owner, windows.length))
            of = np.searchsorted(offsets, hit, "right") - 1
            fresh = np.ones(len(hit), bool)
            fresh[1:] = (np.diff(hit) != 1) | (np.diff(of) != 0)
            begin = np.flatnonzero(fresh)
            end = np.append(begin[1:], len(hit))[: len(begin)] - 1
            local = (hit - offsets[of]).astype(np.int32)
            columns = [seed[of[begin]], excerpt[of[begin]], local[begin], local[end]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["seed", "excerpt", "first", "last"])

    return excerpts.repartition("seed").sortWithinPartitions("seed").mapInArrow(search, "seed long, excerpt long, first int, last int")


def _grouped(excerpts: DataFrame, windows: Windows) -> DataFrame:
    """The same for seeds with too many excerpts for a shard, by the hash of every window."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                table = pa.Table.from_batches([batch.slice(i, 1000)])
                symbols, offsets = _unpacked(table, windows)
                number = table.column("starts").to_numpy()
                start, of = ranges(offsets[:-1], number), np.repeat(np.arange(len(table)), number)
                value = mix(SpanHash(symbols)(start, start + windows.length)).astype(np.int64)
                columns = [value, *(table.column(c).to_numpy()[of] for c in ("seed", "excerpt", "owner")), (start - offsets[of]).astype(np.int32)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["window", "seed", "excerpt", "owner", "first"])

    every = excerpts.mapInArrow(explode, "window long, seed long, excerpt long, owner long, first int")
    known = staged(every.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min("owner").alias("o")).where("n > 1"), "hot-windows")
    repeated = F.col("owner") > F.col("o") if windows.earlier else F.lit(True)
    return every.join(known, "window").where(repeated).select("seed", "excerpt", "first", F.col("first").alias("last"))


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``row``, the same for equal rows only, and ``owner``, the id with null as the smallest."""
    row = F.xxhash64("doc_id", F.col("doc_id").isNull(), "text")
    return docs.withColumn("row", row).withColumn("owner", F.coalesce("doc_id", F.lit(-(2**63))).cast("long"))


def repeated_windows(docs: DataFrame, windows: Windows) -> DataFrame:
    """``row`` and the array ``spans`` of (first, last) starts of its repeated windows.

    ``docs`` has row, owner and text as from ``keyed``.  Texts without repeats are absent.
    """
    texts = docs.select("row", "owner", "text")
    runs = staged(_runs(texts, windows), "seed-runs")
    seeds = runs.groupBy("seed").agg(
        F.count(F.lit(1)).alias("n"), F.min("owner").alias("o"), F.max("owner").alias("p"), (F.min("excerpt") != F.max("excerpt")).alias("mixed")
    )
    seeds = seeds.where("o < p" if windows.earlier else "n > 1").select("seed", F.col("o").alias("earliest"), "mixed")
    hits = staged(runs.join(staged(seeds, "repeated-seeds"), "seed"), "seed-hits")
    same = hits.where("mixed").groupBy("seed", "excerpt").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("owner", "row", "first", "last")).alias("one"))
    same = staged(same, "excerpts")
    plain = hits.where(~F.col("mixed") & (F.col("owner") > F.col("earliest") if windows.earlier else F.lit(True)))
    crowded = staged(same.groupBy("seed").count().where(F.col("count") > SHARD_EXCERPTS).select("seed", F.lit(True).alias("crowded")), "crowded-seeds")
    wanted = same.select("seed", "excerpt", "one.*").join(crowded, "seed", "left")
    cuts = wanted.groupBy("row").agg(F.collect_list(F.struct("seed", "excerpt", "first", "last")).alias("cuts"))
    # Rows that are equal in all columns are cut once each; one is enough.
    excerpts = _excerpts(texts.join(cuts, "row"), windows).dropDuplicates(["seed", "excerpt"])
    excerpts = staged(excerpts, "excerpt-symbols").join(crowded, "seed", "left")
    found = _matched(excerpts.where("crowded is null").drop("crowded"), windows)
    found = found.union(_grouped(excerpts.where("crowded").drop("crowded"), windows))
    found = found.groupBy("seed", "excerpt").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    judged = same.select("seed", "excerpt", "n", F.col("one.owner").alias("holder")).join(found, ["seed", "excerpt"], "left")
    judged = staged(judged.where("n > 1 or found is not null"), "judged-excerpts")
    whole = F.col("owner") > F.col("holder") if windows.earlier else F.col("n") > 1
    moved = F.transform("found", lambda x: F.struct((x.first + F.col("first")).alias("first"), (x.last + F.col("first")).alias("last")))
    mixed = hits.where("mixed").join(judged, ["seed", "excerpt"])
    spans = mixed.select("row", F.inline(F.when(whole, F.array(F.struct("first", "last"))).otherwise(moved)))
    spans = spans.union(plain.select("row", "first", "last"))
    return staged(spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "repeated-spans")


def covered(spans: pa.ListArray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Which symbols lie in a repeated window."""
    of = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    flat = spans.flatten()
    change = np.zeros(int(offsets[-1]) + 1, np.int64)
    if len(flat):
        np.add.at(change, offsets[of] + flat.field("first").to_numpy(), 1)
        np.add.at(change, offsets[of] + flat.field("last").to_numpy() + length, -1)
    return np.cumsum(change)[:-1] > 0
