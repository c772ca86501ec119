"""Find benchmark passages in documents by a prefix-filtered join of word windows.

An item leaks where a document repeats ``window`` consecutive words of it (a shorter item:
all its words).  A window is treated as a set of shingles, a few words each.  All of them
must occur for the window to occur, so its rarest shingle alone decides where to look:

* one pass over the texts keeps the places of the shingles that benchmark items have,
  which also gives the document frequency of each;
* places of a window's rarest shingle are its candidates, if the window fits between the
  ends of the document there;
* a candidate counts when every shingle that covers the window stands in its place.

Texts are read, never shuffled.  Everything is a Spark expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse.llm.repeats import keyed
from guestlapse.llm.staging import staged

SHINGLE = 4
# Everything in ASCII but digits and lower-case letters separates words; A-Z is lower-cased before.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def shingles(of: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; null for a shorter list."""

    def hashes(listed: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(listed) - size)
        each = F.transform(starts, lambda i: F.xxhash64(*[F.get(listed, i + k) for k in range(size)]))
        return F.when(F.size(listed) >= size, each)

    # The one-element array has the words computed once instead of at every use.
    return F.transform(F.array(of), hashes)[0]


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item`` (the id as text, null as empty), ``window`` (a hash), ``length`` and ``listed``, the words of each window."""
    split = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("all"))
    last = F.greatest(F.size("all") - window, F.lit(0))
    placed = split.where(F.size("all") > 0).withColumn("start", F.explode(F.sequence(F.lit(0), last)))
    cut = placed.select("item", F.slice("all", F.col("start") + 1, F.lit(window)).alias("listed"))
    return cut.select("item", F.xxhash64("listed").alias("window"), F.size("listed").alias("length"), "listed").distinct()


def window_shingles(windows: DataFrame) -> DataFrame:
    """Every shingle of each different window, with its ``offset`` and whether it is needed to ``cover`` the window."""
    size = F.least("length", F.lit(SHINGLE))
    by_size = F.coalesce(*[F.when(size == s, shingles(F.col("listed"), s)) for s in range(SHINGLE, 0, -1)])
    exploded = windows.dropDuplicates(["window"]).select("window", "length", size.alias("size"), F.posexplode(by_size).alias("offset", "shingle"))
    cover = (F.col("offset") % F.col("size") == 0) | (F.col("offset") == F.col("length") - F.col("size"))
    return exploded.withColumn("cover", cover)


def shingle_places(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``row``, ``n_words``, ``at`` and ``shingle`` wherever a text has a wanted shingle."""
    sizes = [r[0] for r in wanted.select("size").distinct().collect()]  # at most SHINGLE numbers
    listed = texts.select("row", words(F.col("text")).alias("listed"))
    found = [listed.select("row", F.size("listed").alias("n_words"), F.posexplode(shingles(F.col("listed"), s)).alias("at", "shingle")) for s in sizes]
    places = found[0] if found else listed.select("row", F.lit(0).alias("n_words"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("shingle")).limit(0)
    for more in found[1:]:
        places = places.unionByName(more)
    return places.join(wanted.select("shingle").distinct(), "shingle", "left_semi")


def window_matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``row``, ``start``, ``length`` and ``window`` of every occurrence of a window in a text."""
    parts = staged(window_shingles(windows), "window-shingles")
    places = staged(shingle_places(texts, parts), "shingle-places")
    frequency = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("places"))
    rarity = F.struct(F.coalesce("places", F.lit(0)).alias("places"), "offset", "shingle")
    rarest = parts.join(frequency, "shingle", "left").groupBy("window", "length").agg(F.min(rarity).alias("rarest"))
    probes = rarest.where("rarest.places > 0").select("window", "length", "rarest.offset", "rarest.shingle")
    start = F.col("at") - F.col("offset")
    fitting = places.join(staged(probes, "rarest-shingles"), "shingle").withColumn("start", start)
    fitting = fitting.where("start >= 0 and start + length <= n_words").select("row", "start", "length", "window").distinct()
    needed = parts.where("cover").select("window", "offset", "shingle")
    expected = fitting.join(needed, "window").withColumn("at", F.col("start") + F.col("offset"))
    standing = expected.join(places.select("row", "at", "shingle").distinct(), ["row", "at", "shingle"])
    whole = standing.groupBy("row", "start", "length", "window").agg(F.count(F.lit(1)).alias("found"))
    size = F.least("length", F.lit(SHINGLE))
    return whole.where(F.col("found") == F.ceil(F.col("length") / size)).drop("found")


def covered(spans: Column) -> Column:
    """Words inside at least one of the (start, length) spans, which are sorted by start."""
    begin = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("total"))

    def add(so_far: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        fresh = F.greatest(end - F.greatest(so_far["reach"], span["start"]), F.lit(0))
        return F.struct(F.greatest(so_far["reach"], end).alias("reach"), (so_far["total"] + fresh).alias("total"))

    return F.aggregate(spans, begin, add, lambda done: done["total"])


def leaked_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, ``items`` (sorted ids as text) and contaminated.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored,
    whatever their names.  Null texts and texts without words have no words and are never
    hit.  Rows that share an item_id are one item, null being the id "".  Repeated
    documents each get their row, also with a null doc_id.  Without documents the result
    is empty, without items no document is hit.
    """
    texts = keyed(docs.select("doc_id", "text"))
    windows = staged(item_windows(items, window), "item-windows")
    matches = window_matches(texts, windows)
    spans = F.sort_array(F.collect_set(F.struct("start", "length")))
    hit = matches.groupBy("row").agg(covered(spans).alias("n_hit"), F.sort_array(F.collect_set("window")).alias("windows"))
    hit = staged(hit.withColumn("pattern", F.xxhash64("windows")), "documents-hit")
    # Copies of a leaked text match the same windows, whose items are listed once.
    patterns = hit.dropDuplicates(["pattern"]).select("pattern", F.explode("windows").alias("window"))
    named = patterns.join(windows.select("window", "item"), "window").groupBy("pattern").agg(F.sort_array(F.collect_set("item")).alias("items"))
    marked = hit.select("row", "n_hit", "pattern").join(named, "pattern").drop("pattern")
    counted = texts.select("row", "doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(marked, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def leaked_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with words of benchmark items, the number of these items and a digest of their ids."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return leaked_items(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
