"""Language identification with a string kernel.

Two texts are as alike as their sets of byte n-grams (one to three bytes, A-Z
lower-cased, hashed into a fixed number of bins): shared n-grams over the geometric
mean of both counts.  A bounded set of landmark texts approximates the kernel
(Nystroem), ridge regression fits one score per language against the rest, and texts
are scored in batches by one matrix product with the landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestlapse.llm.staging import extended
from guestlapse.llm.words import chunks, lower_ascii, text_bytes

UNDETERMINED = "und"
BINS_BITS = 14
TEXTS_AT_ONCE = 256  # unpacked, the n-grams of a text take 64 KB


def presence(data: np.ndarray, offsets: np.ndarray, bits: int = BINS_BITS) -> np.ndarray:
    """One row per text: 1.0 in the bin of every n-gram that it holds, 0.0 elsewhere."""
    found = np.zeros((len(offsets) - 1, 1 << bits), np.float32)
    data = lower_ascii(data).astype(np.uint32)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64) << bits, np.diff(offsets))
    flat = found.reshape(-1)
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, 4):
        size = len(data) - n + 1
        if size <= 0:
            break
        gram = (gram[:size] << np.uint32(8)) | data[n - 1 :]
        inside = row[:size] == row[n - 1 :]
        bins = ((gram + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(32 - bits)
        flat[(row[:size] + bins)[inside]] = 1.0
    return found


def _unit(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1.0))


@dataclass
class LanguageModel:
    """Landmark rows (packed bits) and one column of weights per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def scorer(self):
        marks = _unit(np.unpackbits(self.landmarks, axis=1).astype(np.float32)).T.copy()
        return lambda data, offsets: _unit(presence(data, offsets)) @ marks @ self.weights + self.intercept


def training_sample(labelled: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows (doc_id, lang), dealt evenly over the languages in hashed order."""
    order = F.xxhash64(F.lit("language"), "doc_id")
    # A language may hold most rows: shares of it are cut first, so that at most 64 * most of its rows meet.
    share = F.row_number().over(Window.partitionBy("lang", F.pmod(order, F.lit(64))).orderBy(order, "doc_id"))
    few = labelled.select("doc_id", "lang").withColumn("share", share).where(F.col("share") <= most)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    ranked = few.select("doc_id", "lang").withColumn("turn", turn).where(F.col("turn") <= most)
    return ranked.orderBy("turn", "lang").limit(most)


def fit(labelled: DataFrame, most: int = 4000, landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel | None:
    """Learn from rows with text and lang; ``most`` bounds the sample that the fit uses.

    Rows without text or lang are left out; None if none is left.  Only packed n-gram
    bits of the sample reach the driver (2 KB a row).
    """
    usable = labelled.where("lang is not null and text is not null")
    chosen = training_sample(usable, most)
    texts = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).select("turn", "lang", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, rows=TEXTS_AT_ONCE):
            bits = np.packbits(presence(*text_bytes(batch.column("text"))).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("turn"), batch.column("lang"), pa.array([b.tobytes() for b in bits], pa.binary())], ["turn", "lang", "bits"])

    rows = texts.mapInArrow(pack, "turn int, lang string, bits binary").toPandas().sort_values(["turn", "lang", "bits"])
    if rows.empty:
        return None
    languages = sorted(rows.lang.unique())
    packed = np.frombuffer(b"".join(map(bytes, rows.bits)), np.uint8).reshape(len(rows), -1)
    marks = packed[:landmarks]
    unit = lambda bits: _unit(np.unpackbits(bits, axis=1).astype(np.float32))
    near = unit(marks).T
    kernel = np.concatenate([unit(packed[i : i + TEXTS_AT_ONCE]) @ near for i in range(0, len(packed), TEXTS_AT_ONCE)]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[: len(marks)])
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel @ root
    targets = (rows.lang.to_numpy()[:, None] == np.array(languages)[None, :]).astype(np.float64)
    middle, mean = features.mean(axis=0), targets.mean(axis=0)
    centred = features - middle
    solved = np.linalg.solve(centred.T @ centred + ridge * len(rows) * np.eye(centred.shape[1]), centred.T @ (targets - mean))
    return LanguageModel(languages, marks, root @ solved, mean - middle @ solved)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from ``text`` alone; other columns pass through.

    Null texts, texts without any letter, and all texts when there is no model are
    ``und`` with score 0.  Columns already named like the added ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "_letter").withColumn("_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    columns = [f for f in docs.schema.fields if f.name != "_letter"]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        predict = model.scorer() if model else None
        for batch in chunks(batches, rows=TEXTS_AT_ONCE):
            letter = np.asarray(batch.column("_letter").to_numpy(zero_copy_only=False), bool)
            names, best = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            if predict:
                scores = predict(*text_bytes(batch.column("text")))
                names = np.where(letter, np.array(model.languages, object)[scores.argmax(axis=1)], UNDETERMINED)
                best = np.where(letter, np.clip(scores.max(axis=1), 0.0, 1.0), 0.0)
            kept = [batch.column(f.name) for f in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(best, pa.float64())], [*[f.name for f in columns], "lang_pred", "score"])

    return docs.mapInArrow(score, extended(docs.drop("_letter"), "lang_pred string, score double"))


def predicted_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learnt from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    docs = docs.select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
