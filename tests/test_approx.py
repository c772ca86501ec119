"""Approximate queries checked against exact answers and their rank-error bounds."""

import math

from guestlapse.plans import approx, features_sql
from tests.helpers import duck


def _order_stat(values, rank):
    return values[max(1, min(len(values), rank)) - 1]


def test_rfm_quantiles_within_rank_bounds(spark, sf001):
    con = duck(sf001)
    rfm = con.execute(f"SELECT recency_days, frequency_total_bookings, monetary_total_spent FROM ({features_sql.RFM_FEATURES_SQL})").fetchall()
    cols = {"recency_days": 0, "frequency_total_bookings": 1, "monetary_total_spent": 2}
    rows = approx.approx_rfm_quantiles_job(spark, sf001).collect()
    assert len(rows) == 9
    for r in rows:
        vals = sorted(float(x[cols[r.feature]]) for x in rfm)
        n = len(vals)
        assert r["count"] == n
        lo = _order_stat(vals, math.floor((r.q - 0.01) * n))
        hi = _order_stat(vals, math.ceil((r.q + 0.01) * n))
        assert lo <= r.value <= hi


def test_value_tier_edges_within_rank_bounds(spark, sf001):
    con = duck(sf001)
    spend = sorted(x[0] for x in con.execute(f"SELECT monetary_total_spent FROM ({features_sql.MASTER_DATASET_SQL})").fetchall())
    r = approx.approx_value_tier_edges_job(spark, sf001).first()
    n = len(spend)
    assert r.customers == n and r.edge_1 <= r.edge_2 <= r.edge_3
    for q, e in ((0.25, r.edge_1), (0.5, r.edge_2), (0.75, r.edge_3)):
        assert _order_stat(spend, math.floor((q - 0.005) * n)) <= e <= _order_stat(spend, math.ceil((q + 0.005) * n))


def test_monthly_active_guests_close_to_exact(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(f"SELECT month, active_customers FROM ({features_sql.MONTHLY_BOOKING_ACTIVITY_SQL}) WHERE completed > 0").fetchall())
    got = {r.month: r.active_customers for r in approx.approx_monthly_active_guests_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, v in exact.items():
        assert abs(got[m] - v) <= 0.02 * v


def test_approximate_smote_adds_the_required_rows(spark, sf001):
    out = approx.approx_smote_neighbours_job(spark, sf001)
    counts = {(r.is_churned, r.is_synthetic): r["count"] for r in out.groupBy("is_churned", "is_synthetic").count().collect()}
    active, churned = counts[(0, False)], counts[(1, False)]
    assert counts.get((1, True), 0) == max(0, int(0.6 * active) - churned)
    assert (0, True) not in counts
