"""Evaluation of stored predictions against reference SQL, and the hand-worked score example."""

import os

import pytest
from pyspark.sql import functions as F
from guestlapse.plans import evaluation_sql as q


def _example(spark):
    pairs = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.5), (0, 0.4), (1, 0.3), (0, 0.1)]
    return spark.createDataFrame([("m", a, s) for a, s in pairs], "model_name string, actual int, score double")


def test_running_totals_independent_of_partitions(spark):
    from pyspark.sql import functions as F

    from guestlapse.operators.ranking import with_position, with_running_totals

    df = spark.range(0, 5000).selectExpr("id", "id % 3 AS g", "(id * 7919) % 1000 AS v")
    for parts in (1, 3, 17):
        out = with_running_totals(df, [F.col("v"), F.col("id")], ["v"], groups=["g"], partitions=parts)
        pos = with_position(df, [F.col("v"), F.col("id")], groups=["g"], partitions=parts)
        pdf = out.toPandas().sort_values(["g", "v", "id"])
        expected = pdf.groupby("g")["v"].cumsum()
        assert (pdf["cum_v"].values == expected.values).all()
        ppdf = pos.toPandas().sort_values(["g", "v", "id"])
        assert (ppdf["position"].values == ppdf.groupby("g").cumcount().values + 1).all()


def test_positions_are_a_permutation_on_a_real_table(spark, sf001):
    from guestlapse.operators.ranking import with_position
    from guestlapse.sources.tables import read_table

    b = read_table(spark, sf001, "bookings")
    pos = with_position(b.select("booking_id", "updated_at"), [F.col("updated_at"), F.col("booking_id")], partitions=7)
    stats = pos.agg(F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.max("position").alias("m")).first()
    assert stats.n == stats.d == stats.m == b.count()


@pytest.mark.parametrize("decimals", [2, -2])
def test_exact_quantiles(spark, decimals):
    import numpy as np

    from guestlapse.operators.ranking import exact_quantiles

    rng = np.random.default_rng(5)
    vals = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 997), rng.normal(100, 30, 997).round(decimals))]
    df = spark.createDataFrame(vals + [(1, None)], "g int, v double")
    got = {r.g: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], groups=["g"]).collect()}
    for g in range(3):
        xs = np.array(sorted(v for gg, v in vals if gg == g))
        assert got[g].n == len(xs)
        for i, q in enumerate((0.25, 0.5, 0.75)):
            assert got[g][f"q_{i}"] == pytest.approx(np.quantile(xs, q), rel=1e-12)
    empty = exact_quantiles(df.where("v > 1e9"), "v", [0.5]).first()
    assert empty.n == 0 and empty.q_0 is None
    one = exact_quantiles(spark.createDataFrame([(7.5,)] * 9, "v double"), "v", [0.25, 1.0]).first()
    assert tuple(one) == (9, 7.5, 7.5)
