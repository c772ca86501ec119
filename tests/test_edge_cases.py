"""Hand-built bookings that sit on every edge of the feature and label rules."""

import datetime as dt

import pytest

from guestlapse import schemas
from guestlapse.plans import features, retention

AS_OF = dt.date(2024, 1, 31)
D = dt.date.fromisoformat
T0 = dt.datetime(2024, 1, 1)

SEGMENTS = {1: "business_traveler", 2: "business_traveler", 3: "vacation_traveler", 6: "vacation_traveler",
            4: "occasional_visitor", 5: "occasional_visitor", 7: "occasional_visitor"}

# (customer, check-in, check-out, amount, status)
STAYS = [
    (1, "2023-08-04", "2023-08-07", 360.0, "Checked-Out"),
    (2, "2023-08-03", "2023-08-05", 600.0, "Checked-Out"),
    (2, "2024-01-21", "2024-01-23", 300.0, "Cancelled"),
    (3, "2023-03-01", "2023-03-08", 840.0, "Checked-Out"),
    (3, "2023-06-10", "2023-06-12", 240.0, "No-Show"),
    (3, "2023-11-01", "2023-11-06", 750.0, "Checked-Out"),
    (4, "2023-12-01", "2023-12-04", 450.0, "Cancelled"),
    (6, "2024-01-31", "2024-02-01", 120.0, "Checked-Out"),
    (7, "2019-01-15", "2019-01-18", 900.0, "Checked-Out"),
]


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame([(c, D("2019-01-01"), 30, s) for c, s in SEGMENTS.items()], schemas.CUSTOMERS)
    rows = [
        (f"b{i}", c, D(ci), D(co), amt, "King Bed", "Agent", 2, 0, "None", st, T0)
        for i, (c, ci, co, amt, st) in enumerate(STAYS)
    ]
    # An older version of booking b0 with another status and amount, and an exact repeat of b1.
    rows.append(("b0", 1, D("2023-08-04"), D("2023-08-07"), 999.0, "King Bed", "Agent", 2, 0, "None", "Cancelled", dt.datetime(2023, 7, 1)))
    rows.append(rows[1])
    bookings = spark.createDataFrame(rows, schemas.BOOKINGS)
    return customers, bookings


def test_rfm_and_labels(spark, tables):
    customers, bookings = tables
    rfm = {r.customer_id: r for r in features.rfm_features(customers, bookings, AS_OF).collect()}
    want = {1: (180, 1, 0, 0, 360.0, 3), 2: (10, 1, 1, 0, 600.0, 2), 3: (91, 2, 0, 1, 1590.0, 12),
            4: (61, 0, 1, 0, 0.0, 0), 5: (9999, 0, 0, 0, 0.0, 0), 6: (0, 1, 0, 0, 120.0, 1), 7: (1842, 1, 0, 0, 900.0, 3)}
    for c, (rec, done, canc, noshow, spend, nights) in want.items():
        r = rfm[c]
        assert (r.recency_days, r.frequency_total_bookings, r.frequency_cancelled_bookings, r.frequency_noshow_bookings,
                r.monetary_total_spent, r.total_nights_stayed) == (rec, done, canc, noshow, spend, nights)
    labels = {r.customer_id: r for r in features.churn_labels(customers, bookings, AS_OF).collect()}
    assert set(labels) == {1, 2, 3, 6, 7}
    assert {c: labels[c].days_since_last_booking for c in labels} == {1: 180, 2: 181, 3: 91, 6: 0, 7: 1842}
    assert {c: labels[c].is_churned for c in labels} == {1: 0, 2: 1, 3: 1, 6: 0, 7: 1}


def test_tiers_on_the_edges(spark, tables):
    customers, bookings = tables
    edges = features.value_tier_edges(customers, bookings, AS_OF).first()
    assert (edges.customers, edges.edge_1, edges.edge_2, edges.edge_3) == (5, 360.0, 600.0, 900.0)
    tiers = {r.customer_id: r.value_tier for r in features.master_dataset(customers, bookings, AS_OF).collect()}
    assert tiers == {1: "Low", 2: "Medium", 3: "VIP", 6: "Low", 7: "High"}


def test_retention_removes_the_expired(spark, tables):
    customers, bookings = tables
    logs = spark.createDataFrame(
        [("l1", 1, dt.datetime(2019, 1, 1), "hello"), ("l2", 7, dt.datetime(2023, 12, 1), "made-up log text")],
        schemas.SUPPORT_LOGS,
    )
    # cutoff 2019-02-01: booking of customer 7 expires, customers 5 and 7 go, with the expired and the orphaned log.
    as_of = dt.date(2019, 2, 1) + dt.timedelta(days=1825)
    c, b, s = retention.apply_retention(customers, bookings, logs, as_of)
    assert bookings.count() - b.count() == 1
    assert sorted(r.customer_id for r in customers.join(c, "customer_id", "left_anti").collect()) == [5, 7]
    assert s.count() == 0
    pruned = {r.customer_id: r.log_rows for r in retention.prune_customers(customers, bookings, logs, as_of).collect()}
    assert pruned == {5: 0, 7: 1}
