"""Spot signatures: fingerprints that keep to the running text of a page.

Common words (articles, prepositions, auxiliaries) are anchors; each anchor starts a
chain of the next two content words, and the set of hashed chains is the fingerprint.
Navigation, tables and lists hold few anchors and so hardly count.  Sets are compared by
Jaccard similarity; sets whose lengths lie in distant length classes cannot be alike
and are ruled out before their members are compared.  Everything is a Spark expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for in is it of on that the this to was with "
    "au de des du en est et la le les par pour que qui sur un une "
    "auf das dem den der die ein eine im ist mit und von zu "
    "con del el es las los no por se y"
).split()
_MARK = "\u0001"
# Punctuation at either end of a word, each run tried once only.
_AROUND = r"(?<!\S)\p{P}++|(?<!\p{P})\p{P}++(?!\S)"
# A bounded repeat keeps the JVM's regular expressions from recursing deeply; longer runs match again.
_ANCHOR_RUN = rf"(?<!\S)(?:(?:{'|'.join(ANCHORS)})\s+){{1,20}}"


def signatures(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of the chains of a text.

    Punctuation around words does not count.  The start of a text is an anchor too, so
    every text has at least one chain; a null text counts as empty, whose only chain is empty.
    """
    bare = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _AROUND, "")
    marked = F.concat(F.lit(_MARK), F.regexp_replace(bare, _ANCHOR_RUN, _MARK))
    words = F.split(F.regexp_replace(marked, rf"{_MARK}\s+", _MARK), r"\s+")
    return F.transform(F.array(words), _chains)[0]


def _chains(words: Column) -> Column:
    following = F.slice(words, 2, F.size(words))
    low = F.lit(0xFFFFFFFF)
    chain = F.zip_with(words, following, lambda a, b: F.when(a.startswith(_MARK), F.xxhash64(F.ltrim(a, F.lit(_MARK)), F.ltrim(b, F.lit(_MARK))).bitwiseAND(low)))
    return F.sort_array(F.array_distinct(F.array_compact(chain)))


def fingerprint(signature: Column) -> Column:
    """The set as text: eight hex digits per chain, in order."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.hex(s), 8, "0")), "")


def length_class(signature: Column, threshold: float) -> Column:
    """Sets alike by at least ``threshold`` have equal or neighbouring classes."""
    return F.floor(F.log(F.size(signature).cast("double")) / F.lit(-math.log(threshold)))


def likeness(a: Column, b: Column, threshold: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 where it is below ``threshold``.

    With a threshold, pairs from distant length classes are not compared at all.
    """
    shared = F.size(F.array_intersect(a, b))
    similarity = shared / (F.size(a) + F.size(b) - shared)
    if not threshold:
        return similarity
    near = F.abs(length_class(a, threshold) - length_class(b, threshold)) <= 1
    return F.when(near & (similarity >= threshold), similarity).otherwise(0.0)
