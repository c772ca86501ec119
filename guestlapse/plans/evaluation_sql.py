"""Reference SQL (DuckDB dialect) for the evaluation of stored churn predictions."""

from __future__ import annotations

_USABLE = """
scored AS (
  SELECT DISTINCT ON (prediction_id) model_name, is_churned AS actual, churn_probability AS score
  FROM churn_predictions
  WHERE churn_probability IS NOT NULL AND is_churned IN (0, 1)
),
cells AS (
  SELECT model_name,
    count(*) FILTER (WHERE actual = 1 AND score > 0.5) AS tp,
    count(*) FILTER (WHERE actual = 0 AND score > 0.5) AS fp,
    count(*) FILTER (WHERE actual = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (WHERE actual = 0 AND score <= 0.5) AS tn
  FROM scored GROUP BY model_name
),
rates AS (
  SELECT model_name, tp, fp, fn, tn, tp + fp + fn + tn AS n,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0
  FROM cells
),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
    CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0
  FROM rates
),
sc AS (
  SELECT model_name, score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg
  FROM scored GROUP BY 1, 2
),
cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
    sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N,
    sum(neg) OVER (PARTITION BY model_name ORDER BY score ASC) AS neg_upto
  FROM sc WINDOW w AS (PARTITION BY model_name ORDER BY score DESC)
),
auc AS (
  SELECT model_name, max(P)::BIGINT AS positives, max(N)::BIGINT AS negatives,
    CASE WHEN max(P) * max(N) = 0 THEN NULL
      ELSE sum(pos * (neg_upto - neg + 0.5 * neg)) / (max(P) * max(N)) END::DOUBLE AS roc_auc
  FROM cum GROUP BY model_name
)"""

CONFUSION_MATRIX_SQL = f"""WITH {_USABLE}
SELECT model_name, 0 AS actual, 0 AS predicted, tn::BIGINT AS rows FROM cells
UNION ALL SELECT model_name, 0, 1, fp FROM cells
UNION ALL SELECT model_name, 1, 0, fn FROM cells
UNION ALL SELECT model_name, 1, 1, tp FROM cells"""

BINARY_METRICS_SQL = f"""WITH {_USABLE}
SELECT model_name, n::BIGINT AS rows, p1::DOUBLE AS precision, r1::DOUBLE AS recall, f1_1::DOUBLE AS f1,
  (tp + tn) / n AS accuracy FROM f"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_USABLE}
SELECT model_name, '0' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f1_0::DOUBLE AS f1,
  (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1_1, tp + fn FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT model_name, 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n,
  (r0 * (tn + fp) + r1 * (tp + fn)) / n, (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n, n FROM f"""

ROC_AUC_SQL = f"WITH {_USABLE} SELECT * FROM auc"

ROC_CURVE_SQL = f"""WITH {_USABLE}
SELECT model_name, score AS threshold, CASE WHEN N = 0 THEN NULL ELSE cum_neg / N END::DOUBLE AS fpr,
  CASE WHEN P = 0 THEN NULL ELSE cum_pos / P END::DOUBLE AS tpr FROM cum
UNION ALL SELECT DISTINCT model_name, NULL, 0.0, 0.0 FROM scored"""

PR_CURVE_SQL = f"""WITH {_USABLE}
SELECT model_name, score AS threshold, (cum_pos / (cum_pos + cum_neg))::DOUBLE AS precision,
  CASE WHEN P = 0 THEN NULL ELSE cum_pos / P END::DOUBLE AS recall FROM cum
UNION ALL SELECT DISTINCT model_name, NULL, 1.0, 0.0 FROM scored"""

MODEL_COMPARISON_SQL = f"""WITH {_USABLE},
base AS (
  SELECT model_name, count(*)::BIGINT AS rows, avg(actual) AS churn_rate, avg(score) AS mean_probability,
    avg((score - actual) * (score - actual)) AS brier_score
  FROM scored GROUP BY model_name
)
SELECT b.*, a.roc_auc, f.f1_1::DOUBLE AS f1,
  rank() OVER (ORDER BY a.roc_auc DESC NULLS LAST)::INTEGER AS auc_rank
FROM base b JOIN auc a USING (model_name) JOIN f USING (model_name)"""

CALIBRATION_TABLE_SQL = f"""WITH {_USABLE}
SELECT model_name, least(floor(score * 10), 9)::INTEGER AS band, count(*)::BIGINT AS rows,
  avg(score) AS mean_probability, avg(actual) AS observed_rate, avg(actual) - avg(score) AS gap
FROM scored GROUP BY 1, 2"""

PRECISION_AT_TOP_RISK_SQL = """
WITH usable AS (
  SELECT DISTINCT ON (prediction_id) * FROM churn_predictions
  WHERE churn_probability IS NOT NULL AND is_churned IN (0, 1)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY churn_probability DESC, prediction_id)
    <= ceil(count(*) OVER (PARTITION BY model_name) / 5) AS top
  FROM usable
), guests AS (
  SELECT customer_id, job_category FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY join_date ASC NULLS LAST, job_category ASC NULLS LAST, age ASC NULLS LAST) = 1
), marked AS (
  SELECT r.*, CASE WHEN job_category IN ('business_traveler', 'vacation_traveler', 'occasional_visitor')
    THEN job_category ELSE 'other' END AS segment
  FROM ranked r LEFT JOIN guests USING (customer_id)
)
SELECT model_name, COALESCE(segment, 'all') AS segment, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE top)::BIGINT AS targeted,
  count(*) FILTER (WHERE top AND is_churned = 1)::BIGINT AS churned_targeted,
  count(*) FILTER (WHERE top AND is_churned = 1) / nullif(count(*) FILTER (WHERE top), 0) AS precision,
  avg(is_churned) AS churn_rate
FROM marked GROUP BY GROUPING SETS ((model_name), (model_name, segment))"""
