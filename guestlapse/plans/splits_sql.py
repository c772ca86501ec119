"""Reference SQL (DuckDB dialect) for the time-ordered split and its profiles."""

from __future__ import annotations

from guestlapse.plans.features_sql import _base

_TIME_SPLIT = f"""{_base("2025-01-06")},
ordered AS (
  SELECT customer_id, is_churned, recency_days, job_category,
    row_number() OVER (ORDER BY recency_days DESC, customer_id ASC) AS pos, count(*) OVER () AS n
  FROM master
),
time_split AS (
  SELECT customer_id, is_churned, recency_days, job_category,
    CASE WHEN pos <= floor(0.6 * n) THEN 'train'
      WHEN pos <= floor(0.6 * n) + floor(0.2 * n) THEN 'validation' ELSE 'test' END AS split
  FROM ordered
)"""

TIME_AWARE_SPLIT_SQL = f"WITH {_TIME_SPLIT} SELECT customer_id, is_churned, recency_days, split FROM time_split"

SPLIT_PROFILE_SQL = f"""WITH {_TIME_SPLIT},
names AS (SELECT unnest(['train', 'validation', 'test']) AS split),
agg AS (
  SELECT split, count(*) AS rows, avg(is_churned) AS churn_rate, min(recency_days) AS min_recency,
    max(recency_days) AS max_recency
  FROM time_split GROUP BY split
)
SELECT n.split, COALESCE(a.rows, 0)::BIGINT AS rows,
  COALESCE(COALESCE(a.rows, 0) / sum(COALESCE(a.rows, 0)) OVER (), 0)::DOUBLE AS share,
  a.churn_rate, a.min_recency::INTEGER AS min_recency, a.max_recency::INTEGER AS max_recency
FROM names n LEFT JOIN agg a USING (split)"""

SPLIT_SEGMENT_MIX_SQL = f"""WITH {_TIME_SPLIT},
agg AS (SELECT split, job_category, count(*)::BIGINT AS rows FROM time_split GROUP BY 1, 2)
SELECT split, job_category, rows, rows / sum(rows) OVER (PARTITION BY split) AS share FROM agg"""
