"""Splits, SMOTE neighbours, class weights and the logistic fit against brute-force computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from guestlapse import config
from guestlapse.plans import splits, training


def test_quota_example():
    # 3,451 active and 1,536 churned give train 2,070 / 922, validation 690 / 307, test 691 / 307.
    q = splits.class_quotas({0: 3451, 1: 1536})
    assert q == {0: (1381, 691), 1: (614, 307)}
    assert (3451 - 1381, 1536 - 614) == (2070, 922)


def test_stratified_split_sizes(spark):
    rows = [(i, 1 if i % 3 == 0 else 0) for i in range(1, 4988)]
    master = spark.createDataFrame(rows, "customer_id long, is_churned int")
    got = {(r.split, r.is_churned): r["count"] for r in splits.stratified_split(master).groupBy("split", "is_churned").count().collect()}
    counts = {0: sum(1 for _, c in rows if c == 0), 1: sum(1 for _, c in rows if c == 1)}
    quotas = splits.class_quotas(counts)
    for cls in (0, 1):
        hold, test = quotas[cls]
        assert got[("test", cls)] == test
        assert got[("validation", cls)] == hold - test
        assert got[("train", cls)] == counts[cls] - hold
    again = splits.stratified_split(master.repartition(5)).orderBy("customer_id").collect()
    first = splits.stratified_split(master).orderBy("customer_id").collect()
    assert again == first


def test_time_split_order(spark):
    rows = [(i, i % 2, (i * 37) % 101) for i in range(1, 301)]
    master = spark.createDataFrame(rows, "customer_id long, is_churned int, recency_days int")
    out = splits.time_aware_split(master).toPandas()
    assert (out.split == "train").sum() == 180 and (out.split == "validation").sum() == 60
    assert out[out.split == "train"].recency_days.min() >= out[out.split == "validation"].recency_days.max()
    assert out[out.split == "validation"].recency_days.min() >= out[out.split == "test"].recency_days.max()


def _random_rows(spark, n=120, seed=3, churn_every=3):
    rng = np.random.default_rng(seed)
    data = []
    for i in range(n):
        f = [float(x) for x in rng.normal(0, 1, 17) * np.linspace(1, 500, 17)]
        data.append((i + 1, 1 if i % churn_every == 0 else 0, f))
    return spark.createDataFrame(data, "customer_id long, is_churned int, features array<double>"), data


@pytest.mark.parametrize("n", [4, 90, 700])
def test_exact_neighbours_match_brute_force(spark, n):
    df, data = _random_rows(spark, n=n, churn_every=1)
    pool = df.select(F.col("customer_id").alias("_id"), "features")
    got = training.exact_neighbours(pool, pool).toPandas()
    x = np.array([r[2] for r in data])
    ids = np.array([r[0] for r in data])
    for i, cid in enumerate(ids):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        d[i] = np.inf
        want = list(ids[np.lexsort((ids, d))][: min(5, n - 1)])
        have = list(got[got._id == cid].sort_values("rank").n_id)
        assert have == want


def test_a_missing_feature_counts_as_its_stand_in(spark):
    n = len(config.MODEL_FEATURES)
    model = training.ChurnModel(0.5, [0.1] * n, stand_ins=[float(i) for i in range(n)])
    full = [1.0] * n
    rows = [(1, [None, *full[1:]]), (2, [0.0, *full[1:]]), (3, [*full[:3], None, *full[4:]]), (4, [*full[:3], 3.0, *full[4:]])]
    df = spark.createDataFrame(rows, "customer_id long, features array<double>")
    got = {r.customer_id: r.churn_probability for r in training.score(model, df, ["customer_id"]).collect()}
    assert got[1] == got[2] and got[3] == got[4] != got[1]


def test_smote_counts_and_shape(spark):
    df, _ = _random_rows(spark, n=150, churn_every=5)
    out = training.smote_oversample(df).toPandas()
    active = (df.toPandas().is_churned == 0).sum()
    churned = (df.toPandas().is_churned == 1).sum()
    synth = out[out.is_synthetic]
    assert len(synth) == max(0, int(0.6 * active) - churned)
    assert (synth.is_churned == 1).all() and synth.customer_id.isna().all()
    for f in synth.features:
        for i in config.INTEGER_FEATURES:
            assert float(f[i]).is_integer()
    again = training.smote_oversample(df.repartition(7)).toPandas()
    a = sorted(tuple(np.round(f, 9)) for f in synth.features)
    b = sorted(tuple(np.round(f, 9)) for f in again[again.is_synthetic].features)
    assert a == b


def test_smote_noop_when_enough_churned(spark):
    df, _ = _random_rows(spark, n=60, churn_every=2)
    assert training.smote_oversample(df).where("is_synthetic").count() == 0


def test_class_weights_law(spark):
    df, _ = _random_rows(spark, n=100, churn_every=4)
    for r in training.class_weights(df).collect():
        assert r.rows * r.weight == pytest.approx(100 / 2)


def test_newton_fit_matches_numpy(spark):
    df, data = _random_rows(spark, n=200, churn_every=3)
    model = training.fit_logistic(df)
    x = np.hstack([np.ones((len(data), 1)), np.array([r[2] for r in data])])
    y = np.array([r[1] for r in data], dtype=float)
    n1 = y.sum()
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    b = np.zeros(18)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ b)))
        g = x.T @ (w * (p - y))
        g[1:] += b[1:]
        h = (x * (w * p * (1 - p))[:, None]).T @ x
        h[1:, 1:] += np.eye(17)
        b -= np.linalg.solve(h, g)
    got = np.array([model.intercept] + model.coefficients)
    assert np.allclose(got, b, rtol=1e-6, atol=1e-8)


def test_model_roundtrip_scores_equal(spark):
    from guestlapse.session import run_dir

    df, _ = _random_rows(spark, n=120, churn_every=3)
    model = training.fit_logistic(df)
    path = f"{run_dir(spark, 'test_model_roundtrip')}/model"
    model.save(spark, path)
    loaded = training.ChurnModel.load(spark, path)
    before = {r.customer_id: r.churn_probability for r in training.score(model, df, ["customer_id"]).collect()}
    after = training.score(loaded, df, ["customer_id"]).collect()
    assert all(before[r.customer_id] == r.churn_probability for r in after)
    assert all(r.predicted_churn == int(r.churn_probability > 0.5) for r in after)


def test_sums_over_many_batches_match_numpy(spark):
    draw = np.random.default_rng(3)
    x, y, w = draw.normal(0, 30, (500, 4)), draw.integers(0, 2, 500), draw.uniform(0.5, 2, 500)
    rows = spark.createDataFrame([(float(a), float(b), c.tolist()) for a, b, c in zip(y, w, x)], "label double, weight double, features array<double>")
    beta = np.array([0.3, -2.0, 1.0, 0.5, 4.0])  # far from the optimum, where exp() of a plain sum overflows
    full = np.column_stack([np.ones(500), x])
    z = full @ beta
    p = 1 / (1 + np.exp(-z))
    packed = training.packed_rows(rows.repartition(7))
    assert packed.count() <= 7
    loss, gradient, hessian = training._newton_sums(packed, beta)
    assert loss == pytest.approx(w @ (np.logaddexp(0, z) - y * z))
    assert np.allclose(gradient, full.T @ (w * (p - y))) and np.allclose(hessian, (full * (w * p * (1 - p))[:, None]).T @ full)
