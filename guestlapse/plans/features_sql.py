"""Reference SQL (DuckDB dialect) for the feature, label and report jobs.

Each constant computes, over views named after the tables, what the Spark job
of the same name returns; the tests run both and compare.  They are written
independently of the Spark plans: plain double sums, window de-duplication and
``quantile_cont``.
"""

from __future__ import annotations

SEGMENT_CASE = (
    "CASE job_category WHEN 'business_traveler' THEN 180 WHEN 'vacation_traveler' THEN 90 "
    "WHEN 'occasional_visitor' THEN 365 END"
)


def _base(as_of: str, point_in_time: bool = False) -> str:
    """CTEs cur_b, cur_c, stats, rfm, labels, edges and master for one reference date."""
    written = f"WHERE updated_at < (DATE '{as_of}' + 1)::TIMESTAMP" if point_in_time else ""
    checked_in = f"WHERE check_in_date <= DATE '{as_of}'" if point_in_time else ""
    joined = f"WHERE join_date <= DATE '{as_of}'" if point_in_time else ""
    return f"""
cur_b AS (
  SELECT * FROM (
    SELECT * FROM bookings {written}
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
  ) {checked_in}
),
cur_c AS (
  SELECT customer_id, join_date, age, job_category FROM customers {joined}
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY join_date ASC NULLS LAST, job_category ASC NULLS LAST, age ASC NULLS LAST) = 1
),
stats AS (
  SELECT customer_id,
    max(check_in_date) AS last_check_in,
    max(CASE WHEN status = 'Checked-Out' THEN check_in_date END) AS last_done,
    count(*) FILTER (WHERE status = 'Checked-Out') AS completed,
    count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
    count(*) FILTER (WHERE status = 'No-Show') AS no_show,
    sum(CASE WHEN status = 'Checked-Out' THEN amount_spent END) AS spent,
    avg(CASE WHEN status = 'Checked-Out' THEN amount_spent END) AS spent_avg,
    max(CASE WHEN status = 'Checked-Out' THEN amount_spent END) AS spent_max,
    sum(CASE WHEN status = 'Checked-Out' THEN check_out_date - check_in_date END) AS nights,
    avg(CASE WHEN status = 'Checked-Out' THEN check_out_date - check_in_date END) AS nights_avg
  FROM cur_b GROUP BY customer_id
),
rfm AS (
  SELECT c.customer_id, c.job_category, c.age,
    CAST(COALESCE(DATE '{as_of}' - s.last_check_in, 9999) AS INTEGER) AS recency_days,
    COALESCE(s.completed, 0)::BIGINT AS frequency_total_bookings,
    COALESCE(s.cancelled, 0)::BIGINT AS frequency_cancelled_bookings,
    COALESCE(s.no_show, 0)::BIGINT AS frequency_noshow_bookings,
    COALESCE(s.spent, 0)::DOUBLE AS monetary_total_spent,
    COALESCE(s.spent_avg, 0)::DOUBLE AS monetary_avg_per_booking,
    COALESCE(s.spent_max, 0)::DOUBLE AS monetary_max_booking,
    COALESCE(s.nights, 0)::BIGINT AS total_nights_stayed,
    COALESCE(s.nights_avg, 0)::DOUBLE AS avg_nights_per_stay,
    COALESCE(s.cancelled, 0)::DOUBLE / (COALESCE(s.completed, 0) + COALESCE(s.cancelled, 0)
      + COALESCE(s.no_show, 0) + 0.001::DOUBLE) AS cancellation_rate,
    COALESCE(s.spent, 0)::DOUBLE / (COALESCE(s.nights, 0) + 0.001::DOUBLE) AS monetary_avg_per_night,
    COALESCE(s.completed, 0)::DOUBLE / 4.0 AS frequency_bookings_per_year,
    s.last_done, c.join_date
  FROM cur_c c LEFT JOIN stats s USING (customer_id)
),
labels AS (
  SELECT customer_id, job_category, last_done AS last_booking_date,
    CAST(DATE '{as_of}' - last_done AS INTEGER) AS days_since_last_booking,
    {SEGMENT_CASE} AS churn_threshold,
    CAST(DATE '{as_of}' - last_done > {SEGMENT_CASE} AS INTEGER) AS is_churned,
    join_date
  FROM rfm
  WHERE last_done IS NOT NULL
    AND job_category IN ('business_traveler', 'vacation_traveler', 'occasional_visitor')
),
edges AS (
  SELECT count(*)::BIGINT AS customers,
    quantile_cont(r.monetary_total_spent, 0.25) AS edge_1,
    quantile_cont(r.monetary_total_spent, 0.5) AS edge_2,
    quantile_cont(r.monetary_total_spent, 0.75) AS edge_3
  FROM labels l JOIN rfm r USING (customer_id)
),
master AS (
  SELECT l.is_churned, r.customer_id, r.job_category, r.age, r.recency_days,
    r.frequency_total_bookings, r.frequency_cancelled_bookings, r.frequency_noshow_bookings,
    r.cancellation_rate, r.monetary_total_spent, r.monetary_avg_per_booking, r.monetary_max_booking,
    r.monetary_avg_per_night, r.total_nights_stayed, r.avg_nights_per_stay, r.frequency_bookings_per_year,
    r.monetary_total_spent / (r.frequency_total_bookings + 1.0) AS avg_spend_per_booking,
    CASE WHEN r.recency_days = -1 THEN NULL
      ELSE r.frequency_total_bookings::DOUBLE / (r.recency_days + 1) END AS engagement_score,
    CASE WHEN r.monetary_total_spent <= e.edge_1 THEN 'Low'
      WHEN r.monetary_total_spent <= e.edge_2 THEN 'Medium'
      WHEN r.monetary_total_spent <= e.edge_3 THEN 'High' ELSE 'VIP' END AS value_tier
  FROM labels l JOIN rfm r USING (customer_id), edges e
)"""


_AS_OF = "2025-01-06"
_PAST = "2024-07-01"
_RFM_COLS = """customer_id, job_category, age, recency_days, frequency_total_bookings,
  frequency_cancelled_bookings, frequency_noshow_bookings, monetary_total_spent, monetary_avg_per_booking,
  monetary_max_booking, total_nights_stayed, avg_nights_per_stay, cancellation_rate, monetary_avg_per_night,
  frequency_bookings_per_year"""
_LABEL_COLS = "customer_id, job_category, last_booking_date, days_since_last_booking, churn_threshold, is_churned"

CURRENT_BOOKINGS_SQL = """
SELECT * FROM bookings
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
"""

CURRENT_CUSTOMERS_SQL = """
WITH firsts AS (
  SELECT customer_id, join_date, age, job_category FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY join_date ASC NULLS LAST, job_category ASC NULLS LAST, age ASC NULLS LAST) = 1
), counts AS (
  SELECT customer_id, count(*)::BIGINT AS rows_seen,
    count(DISTINCT row(join_date, age, job_category)) > 1 AS conflicting
  FROM customers GROUP BY customer_id
)
SELECT f.customer_id, f.join_date, f.age, f.job_category, c.rows_seen, c.conflicting
FROM firsts f JOIN counts c USING (customer_id)
"""

RFM_FEATURES_SQL = f"WITH {_base(_AS_OF)} SELECT {_RFM_COLS} FROM rfm"
CHURN_LABELS_SQL = f"WITH {_base(_AS_OF)} SELECT {_LABEL_COLS} FROM labels"
VALUE_TIER_EDGES_SQL = f"WITH {_base(_AS_OF)} SELECT * FROM edges"
MASTER_DATASET_SQL = f"WITH {_base(_AS_OF)} SELECT * FROM master"
POINT_IN_TIME_RFM_SQL = f"WITH {_base(_PAST, True)} SELECT {_RFM_COLS} FROM rfm"
POINT_IN_TIME_CHURN_LABELS_SQL = f"WITH {_base(_PAST, True)} SELECT {_LABEL_COLS} FROM labels"

OFF_SEASON_GUESTS_SQL = f"""WITH {_base(_AS_OF)}, dates AS (
  SELECT DISTINCT customer_id, check_in_date FROM (
    SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
  ) WHERE status = 'Checked-Out'
), steps AS (
  SELECT *, check_in_date - lag(check_in_date) OVER (PARTITION BY customer_id ORDER BY check_in_date) AS gap FROM dates
), gaps AS (
  SELECT customer_id, count(*)::BIGINT AS stay_dates, max(gap)::INTEGER AS longest_return_gap FROM steps GROUP BY 1
)
SELECT customer_id, job_category, days_since_last_booking, stay_dates, longest_return_gap,
  COALESCE(longest_return_gap >= days_since_last_booking, false) AS is_seasonal
FROM labels JOIN gaps USING (customer_id) WHERE is_churned = 1
"""

LAST_COMPLETED_BOOKING_SQL = """
WITH cur_b AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
)
SELECT customer_id, max(check_in_date) AS last_booking_date, count(*)::BIGINT AS completed_stays
FROM cur_b
WHERE status = 'Checked-Out' AND customer_id IN (SELECT customer_id FROM customers)
GROUP BY customer_id
"""

_RATES = """count(*)::BIGINT AS customers, COALESCE(sum(is_churned), 0)::BIGINT AS churned,
  round_even(100.0 * sum(is_churned) / count(*), 2)::DOUBLE AS churn_pct"""

CHURN_OVERALL_SQL = f"WITH {_base(_AS_OF)} SELECT {_RATES} FROM labels"
CHURN_BY_SEGMENT_SQL = f"WITH {_base(_AS_OF)} SELECT job_category, {_RATES} FROM labels GROUP BY job_category"
CHURN_BY_JOIN_COHORT_SQL = f"""WITH {_base(_AS_OF)}
SELECT strftime(join_date, '%Y') || '-Q' || quarter(join_date) AS join_quarter, job_category, {_RATES}
FROM labels GROUP BY 1, 2"""

SEGMENT_CHANNEL_MIX_SQL = f"""WITH {_base(_AS_OF)},
mix AS (
  SELECT c.job_category, b.booking_channel, count(*)::BIGINT AS bookings,
    count(*) FILTER (WHERE b.status = 'Checked-Out')::BIGINT AS completed,
    COALESCE(sum(CASE WHEN b.status = 'Checked-Out' THEN b.amount_spent END), 0)::DOUBLE AS revenue
  FROM cur_b b JOIN cur_c c USING (customer_id)
  WHERE c.job_category IN ('business_traveler', 'vacation_traveler', 'occasional_visitor')
  GROUP BY 1, 2
)
SELECT *, bookings / sum(bookings) OVER (PARTITION BY job_category) AS share FROM mix"""

MONTHLY_BOOKING_ACTIVITY_SQL = """
WITH cur_b AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
)
SELECT date_trunc('month', check_in_date)::DATE AS month, count(*)::BIGINT AS bookings,
  count(*) FILTER (WHERE status = 'Checked-Out')::BIGINT AS completed,
  count(*) FILTER (WHERE status = 'Cancelled')::BIGINT AS cancelled,
  count(*) FILTER (WHERE status = 'No-Show')::BIGINT AS no_show,
  COALESCE(sum(CASE WHEN status = 'Checked-Out' THEN amount_spent END), 0)::DOUBLE AS revenue,
  count(DISTINCT CASE WHEN status = 'Checked-Out' THEN customer_id END)::BIGINT AS active_customers
FROM cur_b GROUP BY 1
"""

SUPPORT_CONTACT_BY_CHURN_SQL = f"""WITH {_base(_AS_OF)},
logs AS (
  SELECT customer_id, count(DISTINCT interaction_id) AS logs FROM support_logs GROUP BY customer_id
)
SELECT l.job_category, l.is_churned, count(*)::BIGINT AS customers,
  count(g.logs)::BIGINT AS customers_with_logs, COALESCE(sum(g.logs), 0)::BIGINT AS logs,
  COALESCE(sum(g.logs), 0)::DOUBLE / count(*) AS logs_per_customer
FROM labels l LEFT JOIN logs g USING (customer_id)
GROUP BY 1, 2"""

RFM_DESCRIBE_SQL = f"""WITH {_base(_AS_OF)},
long AS (
  SELECT 'recency_days' AS feature, recency_days::DOUBLE AS v FROM rfm
  UNION ALL SELECT 'frequency_total_bookings', frequency_total_bookings::DOUBLE FROM rfm
  UNION ALL SELECT 'monetary_total_spent', monetary_total_spent FROM rfm
)
SELECT feature, count(v)::BIGINT AS count, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY feature"""

LABEL_TIER_COUNTS_SQL = f"""WITH {_base(_AS_OF)},
stacked AS (
  SELECT 'is_churned' AS column_name, is_churned::VARCHAR AS value FROM master
  UNION ALL SELECT 'value_tier', value_tier FROM master
), counts AS (
  SELECT column_name, value, count(*)::BIGINT AS customers FROM stacked GROUP BY 1, 2
)
SELECT column_name, value, customers,
  customers / sum(customers) OVER (PARTITION BY column_name) AS share,
  row_number() OVER (PARTITION BY column_name ORDER BY customers DESC, value ASC)::INTEGER AS position
FROM counts"""

MASTER_PREVIEW_SQL = f"WITH {_base(_AS_OF)} SELECT * FROM master ORDER BY customer_id LIMIT 10"

CHURN_TREND_MONTHLY_SQL = f"""
WITH months AS (
  SELECT last_day(d)::DATE AS as_of FROM range(DATE '2020-06-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)
), cur AS (
  SELECT m.as_of, b.customer_id, b.check_in_date, b.status
  FROM months m JOIN bookings b ON b.updated_at < (m.as_of + 1)::TIMESTAMP
  QUALIFY row_number() OVER (PARTITION BY m.as_of, b.booking_id ORDER BY b.updated_at DESC) = 1
), done AS (
  SELECT as_of, customer_id, max(check_in_date) AS last_done FROM cur
  WHERE check_in_date <= as_of AND status = 'Checked-Out' GROUP BY 1, 2
), cust AS (
  SELECT customer_id, join_date, job_category FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY join_date ASC NULLS LAST, job_category ASC NULLS LAST, age ASC NULLS LAST) = 1
), labels AS (
  SELECT d.as_of, c.job_category, CAST(d.as_of - d.last_done > {SEGMENT_CASE} AS INTEGER) AS is_churned
  FROM done d JOIN cust c USING (customer_id)
  WHERE c.join_date <= d.as_of AND c.job_category IN ('business_traveler', 'vacation_traveler', 'occasional_visitor')
)
SELECT as_of, job_category, {_RATES} FROM labels GROUP BY 1, 2
"""
