"""Text quality scored by a sparse ensemble of rules.

Shallow trees over text statistics propose rules (the conjunction of conditions along
each path), a lasso logistic regression keeps and weighs a few of them, and the result
is compiled into one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse.llm.staging import extended, staged
from guestlapse.llm.words import SpanHash, chunks, text_bytes, word_spans

# Byte classes counted per text, as shares of its bytes.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".?",
    "comma": b",;:",
    "bang": b"!",
    "pipe": b"|",
    "symbol": b"#$%&*+=<>@^_~{}[]\\/",
    "line": b"\n",
}
STATISTICS = [*CLASSES, "other_bytes", "words", "word_length", "longest_word", "short_words", "distinct_words", "distinct_lines"]

Rule = tuple[tuple[str, str, float], ...]


def _distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of distinct values in each run (1 for an empty run)."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, owner))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    total = np.diff(offsets)
    return np.where(total > 0, np.bincount(owner[order], fresh, len(total)) / np.maximum(total, 1), 1.0)


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    kind = np.zeros(256, np.int64)
    kind[128:] = len(CLASSES) + 1
    for i, members in enumerate(CLASSES.values()):
        kind[list(members)] = i + 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    width = len(CLASSES) + 2
    size = np.maximum(np.diff(offsets), 1)[:, None]
    shares = np.bincount(owner * width + kind[data], minlength=n * width).reshape(n, width)[:, 1:] / size
    starts, ends, words = word_spans(data, offsets)
    span = SpanHash(data)
    length, of = ends - starts, np.repeat(np.arange(n), np.diff(words))
    count = np.diff(words)
    longest = np.zeros(n)
    np.maximum.at(longest, of, length)
    some = np.maximum(count, 1)
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    lines = np.searchsorted(line_starts, offsets)
    return np.column_stack([
        shares, count, np.bincount(of, length, n) / some, longest, np.bincount(of, length <= 2, n) / some,
        _distinct(span(starts, ends), words), _distinct(span(line_starts, line_ends), lines),
    ])


def with_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by the statistics of the whole text; a null text counts as empty."""
    docs = docs.drop(*STATISTICS)
    others = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values = _statistics(*text_bytes(batch.column("text"))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], *[pa.array(v) for v in values.T]], [*others, *STATISTICS])

    return docs.mapInArrow(measure, extended(docs.select(*others), ", ".join(f"{name} double" for name in STATISTICS)))


def tree_rules(forest) -> list[Rule]:
    """Every path from a root to an inner or leaf node, as its conditions."""
    rules: set[Rule] = set()

    def walk(node, path: Rule) -> None:
        if path:
            rules.add(path)
        if node.subtreeDepth():
            name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), (*path, (name, "<=", at)))
            walk(node.rightChild(), (*path, (name, ">", at)))

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), ())
    return sorted(rules)


def condition(rule: Rule) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    text = " AND ".join(f"`{name}` {sign} {at!r}D" for name, sign, at in rule)
    return F.expr(f"CAST({text} AS DOUBLE)")


def fit(labelled: DataFrame, trees: int = 30, depth: int = 3, lasso: float = 0.001, seed: int = 5) -> Column:
    """Learn from rows of statistics with ``quality`` 0 or 1; returns the score as a column.

    With one class only, or no row, the score is that class's share (0.5 for no row).
    """
    counts = {r.quality: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return F.lit(float(next(iter(counts), 0.5)))
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="quality", numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.5)
    rules = tree_rules(forest.fit(rows))
    held = labelled.select("quality", array_to_vector(F.array(*[condition(r) for r in rules])).alias("rules"))
    model = LogisticRegression(featuresCol="rules", labelCol="quality", elasticNetParam=1.0, regParam=lasso, maxIter=60, standardization=False).fit(staged(held, "rules"))
    total = F.lit(float(model.intercept))
    for rule, weight in zip(rules, model.coefficients.toArray()):
        if weight:
            total = total + condition(rule) * F.lit(float(weight))
    return 1 / (1 + F.exp(-total))


def document_quality_job(spark: SparkSession, tables_dir: str, most: int = 20_000) -> DataFrame:
    """Quality score of every document; a fifth of the documents is never learnt from.

    The fit uses at most ``most`` labelled documents, chosen by a hash of their ids.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(F.col("quality").isin(0, 1) & ~held_out)
    labels = labels.select("doc_id", F.col("quality").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    score = fit(staged(with_statistics(docs.join(F.broadcast(labels), "doc_id")), "labelled"))
    scored = with_statistics(docs).select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
