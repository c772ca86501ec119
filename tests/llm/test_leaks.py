"""Benchmark passages in documents against a direct search of every window."""

import random
import re

import pytest

from guestlapse.llm import leaks

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def searched(docs, items, window):
    """n_words, n_hit and the items found, for each text."""
    out = []
    for text in docs:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(window, len(p))
            windows = {tuple(p[i : i + n]) for i in range(len(p) - n + 1)} if p else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add("" if item is None else str(item))
        out.append((len(words), len(hit), sorted(found), bool(hit)))
    return out


@pytest.mark.parametrize("window", [10, 5])
def test_all_windows_of_items_are_found(spark, window):
    draw = random.Random(3)
    passages = [" ".join(f"w{draw.randint(0, 9)}" for _ in range(n)) for n in (30, 14, 10, 9, 3, 2, 1, 12)]
    items = list(enumerate(passages)) + [(3, passages[0]), (None, passages[1]), (20, None), (21, " .,"), (100, passages[4].upper())]
    texts = [None, "", " ;", "é", passages[0].replace(" ", ", "), passages[0][:40], "W1", " ".join([passages[1]] * 3)]
    for _ in range(60):  # made-up documents with pieces of items between other words
        words = [f"w{draw.randint(0, 30)}" for _ in range(draw.randint(0, 40))]
        p = draw.choice(passages).split()
        a = draw.randrange(len(p))
        words[len(words) // 2 : len(words) // 2] = p[a : a + draw.randint(1, 30)]
        texts.append("-".join(words))
    texts += texts[-5:]
    rows = [(i if i else None, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, shingle string")
    table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, window int")
    got = leaks.leaked_items(docs.union(docs.limit(6)), table, window).collect()
    want = [(i if i else None, *r) for i, r in enumerate(searched(texts, items, window))]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(want + want[:6], key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert leaks.leaked_items(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in leaks.leaked_items(docs, items.limit(0)).collect()] == [(1, 2, 0, [], False)]
    assert [tuple(r) for r in leaks.leaked_items(docs, items).collect()] == [(1, 2, 2, ["1"], True)]
