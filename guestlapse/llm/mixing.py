"""Mix sources to target weights by repeating documents.

Each source gets a share of all words by its weight, at most ``max_repeats`` times its
own words.  Target over size is the source's repetition rate: a document is taken
floor(rate) times, and once more when a hash-seeded draw falls below the fraction.  Few or
long documents can miss their source's target by far, so each source uses that of several
seeds which comes closest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse.functions.hashing import uniform
from guestlapse.llm.staging import staged
from guestlapse.llm.words import WORD
from guestlapse.operators.ranking import with_position, with_running_totals

CYCLE = (1, 2, 3)
SEEDS = 32  # draws to choose from per source


def cyclic_weights(sources: DataFrame, source: str = "source") -> DataFrame:
    """Weights 1, 2, 3, 1, ... over the sources by code point, null last."""
    ranked = with_position(sources, [F.col(source).isNull(), F.col(source)], name="_place")
    weight = F.element_at(F.array(*map(F.lit, CYCLE)), ((F.col("_place") - 1) % len(CYCLE) + 1).cast("int"))
    return ranked.withColumn("weight", weight.cast("double")).drop("_place")


def source_targets(sizes: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target`` to rows of source_size and weight: shares of the total, none above its cap.

    What a capped source cannot take is shared among the others by weight until
    nobody is above its cap.  With sources in the order in which they reach their cap
    (cap over weight), the level at which sharing stops follows from running totals.
    """
    capped = sizes.withColumn("_cap", F.col("source_size") * float(max_repeats)).withColumn("_level", F.col("_cap") / F.col("weight"))
    total = capped.agg(F.sum("source_size").alias("_all"), F.sum("weight").alias("_weights"))
    order = [F.col("_level"), F.xxhash64("source")]
    running = with_running_totals(capped, order, ["_cap", "weight"]).crossJoin(F.broadcast(total))
    left = F.col("_all") - (F.col("cum__cap") - F.col("_cap"))
    share = left / (F.col("_weights") - (F.col("cum_weight") - F.col("weight")))
    first = F.min(F.struct("_level", (-share).alias("s")))
    level = running.where(share <= F.col("_level")).agg((-first["s"]).alias("_stop"))
    target = F.least("_cap", F.col("weight") * F.coalesce("_stop", F.lit(float("inf"))))
    return capped.crossJoin(F.broadcast(level)).withColumn("target", target).drop("_cap", "_level", "_stop")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixture(docs: DataFrame, seed: int = 7, max_repeats: float = 3.0) -> DataFrame:
    """Add size, source_size, target and ``copies`` (how often the mix takes the document).

    Columns ``doc_id``, ``text`` and ``source`` are needed, others pass through (any
    named like an added one is replaced).  Null and empty texts have size 0 and are
    taken by the same draw.  A null source is a source of its own.  Repeated rows share
    their draw, so they are taken equally often.  No source weighs more than
    ``max_repeats`` times its words; an empty table gives an empty mix.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    counted = staged(docs.select("source", "doc_id", F.xxhash64("text").alias("said"), "size"), "document-sizes")
    sizes = staged(counted.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = staged(source_targets(cyclic_weights(sizes), max_repeats), "source-targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("_rate"))
    of_source = F.col("source").eqNullSafe(F.col("_source"))

    def copies(turn: int | Column, said: Column) -> Column:
        draw = uniform(seed, "mixture", turn if isinstance(turn, Column) else F.lit(turn), F.col("doc_id"), said)
        return (F.floor("_rate") + (draw < F.col("_rate") - F.floor("_rate")).cast("long")).cast("long")

    taken = [F.sum(copies(turn, F.col("said")) * F.col("size")).alias(f"t{turn}") for turn in range(SEEDS)]
    drawn = counted.join(targets, of_source).groupBy("_source").agg(F.first("target").alias("target"), *taken)
    missed = F.array(*[F.struct(F.abs(F.col(f"t{turn}") - F.col("target")).alias("by"), F.lit(turn).alias("turn")) for turn in range(SEEDS)])
    best = staged(drawn.select(F.col("_source").alias("_drawn"), F.array_min(missed)["turn"].alias("_turn")), "source-draws")
    targets = staged(targets.join(best, F.col("_source").eqNullSafe(F.col("_drawn"))).drop("_drawn"), "source-rates")
    joined = docs.join(targets, of_source)
    return joined.withColumn("copies", copies(F.col("_turn"), F.xxhash64("text"))).drop("_source", "_rate", "_turn")


def emit(mixed: DataFrame) -> DataFrame:
    """Each row ``copies`` times."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("_copy")


def source_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    mixed = mixture(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
