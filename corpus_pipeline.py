"""From raw documents to packed training sequences.

Every stage works on all that the stage before it kept and is stored as Parquet in the
shared work folder before the next one starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse.llm import language, mixing, near_text, packing, suffix_dedup
from guestlapse.llm.staging import discard, recorded, staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(function: Stage) -> Stage:
    """Pass further columns of the documents through as one, so that no name can clash with those a stage adds."""

    @wraps(function)
    def start(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return function(spark, docs, tables_dir)
        packed = docs.select(*DOCUMENT, F.struct(*[F.col(f"`{c}`") for c in others]).alias("further_columns"))
        done = function(spark, packed, tables_dir)
        return done.select(*DOCUMENT, "further_columns.*").select(*[F.col(f"`{c}`") for c in docs.columns])

    return start


@keeps_columns
def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without a language go."""
    found = language.identify(docs, language.fit(docs)).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word n-grams."""
    return near_text.distinct_documents(docs)


@keeps_columns
def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut all strings of 400 bytes that occur more than once out of the texts."""
    text = suffix_dedup.whole_text(F.col("kept"))
    cut = suffix_dedup.remove_repeats(docs).withColumn("text", text)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return mixing.emit(mixing.mixture(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of 4096."""
    return packing.pack(staged(packing.token_pieces(docs, packing.tokenizer_path()), "pieces"))


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns where every piece of text was packed.

    Further columns of the documents go along until packing, whatever their names.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, function in STAGES:
        with recorded() as made:
            result = function(spark, docs, tables_dir)
        docs = staged(result, name.replace(" ", "-"))
        discard(spark, made)
    return docs
