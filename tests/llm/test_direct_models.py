"""Rules, string kernel and fingerprints against direct computations on small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from guestlapse.llm import language, quality, spotsigs


def test_compiled_rules_hold_where_their_conditions_do(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["ab", "C3", "long-word", "!!", "a\n"]) for _ in range(draw.randint(0, 40))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    stats = quality.with_statistics(rows).cache()
    known = {r.doc_id: r.asDict() for r in stats.collect()}
    names = quality.STATISTICS
    # Thresholds are values of rows, so that some rows lie exactly on them.
    rules = []
    for _ in range(25):
        chosen = draw.sample(names, draw.randint(1, 3))
        rules.append(tuple((n, draw.choice(["<=", ">"]), float(known[draw.randrange(60)][n])) for n in chosen))
    got = stats.select("doc_id", F.array(*[quality.condition(r) for r in rules]).alias("held")).collect()
    holds = lambda row, rule: all(row[n] <= at if sign == "<=" else row[n] > at for n, sign, at in rule)
    assert {r.doc_id: r.held for r in got} == {i: [float(holds(row, rule)) for rule in rules] for i, row in known.items()}


def test_language_scores_equal_the_set_kernel(spark):
    learnt = [("the cat sat on the mat", "en"), ("a dog and the cat", "en"), ("der hund und die katze", "de"), ("das ist ein haus", "de"), ("le chat est là", "fr")]
    model = language.fit(spark.createDataFrame([(i, t, g) for i, (t, g) in enumerate(learnt)], "doc_id long, text string, lang string"))

    def grams(text):
        data = bytes(b + 32 if 65 <= b <= 90 else b for b in text.encode())
        parts = {data[i : i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}
        return {((int.from_bytes(p) + (len(p) << 24)) * 2654435761 % 2**32) >> (32 - language.BINS_BITS) for p in parts}

    like = lambda a, b: len(a & b) / (len(a) * len(b)) ** 0.5
    order = {r.doc_id: r.turn for r in language.training_sample(spark.createDataFrame([(i, g) for i, (_, g) in enumerate(learnt)], "doc_id long, lang string"), 9).collect()}
    marks = [grams(learnt[i][0]) for i in sorted(order, key=lambda i: (order[i], learnt[i][1]))]
    texts = ["The CAT and a dog", "die katze ist im haus", "là", "x", "the cat sat on the mat " * 500]
    got = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    for row in got:
        near = [like(grams(texts[row.doc_id]), m) for m in marks]
        scores = [sum(k * w for k, w in zip(near, model.weights[:, i])) + model.intercept[i] for i in range(len(model.languages))]
        best = max(range(len(scores)), key=scores.__getitem__)
        assert row.lang_pred == model.languages[best]
        assert row.score == pytest.approx(min(max(scores[best], 0), 1), abs=1e-3)


def test_fingerprints_hold_the_chains_after_anchors(spark):
    draw = random.Random(8)
    words = ["the", "of", "und", "sea", "view", "room", "old", "town", "key"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 30))) for _ in range(40)]
    texts += ["", None, "the " * 50 + "sea", "sea", texts[0].upper()]

    def chains(text):
        # The last word is never an anchor, since nothing follows it.
        tokens = (text or "").lower().split() or [""]
        content = [i for i, w in enumerate(tokens) if i == len(tokens) - 1 or w not in spotsigs.ANCHORS]
        after = [i == 0 or tokens[i - 1] in spotsigs.ANCHORS for i in content]
        following = [*[tokens[i] for i in content[1:]], None]
        return {(tokens[i], f) for i, f, a in zip(content, following, after) if a}

    sets = [chains(t) for t in texts]
    signed = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", spotsigs.signatures(F.col("text")).alias("s")).cache()
    pairs = signed.toDF("a", "x").join(signed.toDF("b", "y"), F.col("a") <= F.col("b"))
    rows = pairs.select("a", "b", spotsigs.likeness(F.col("x"), F.col("y")).alias("near"), (spotsigs.fingerprint(F.col("x")) == spotsigs.fingerprint(F.col("y"))).alias("equal")).collect()
    for r in rows:
        a, b = sets[r.a], sets[r.b]
        assert r.near == pytest.approx(len(a & b) / len(a | b)), (texts[r.a], texts[r.b])
        assert r.equal == (a == b)
