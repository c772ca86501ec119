"""Reference SQL (DuckDB dialect) for absences, win-back offers and support terms."""

from guestlapse.plans.features_sql import _AS_OF, _base, SEGMENT_CASE

_STAYS = f"""{_base(_AS_OF)}, stays AS (
  SELECT customer_id, job_category, check_in_date AS day, sum(amount_spent) AS spent, {SEGMENT_CASE} AS threshold
  FROM cur_b JOIN cur_c USING (customer_id)
  WHERE status = 'Checked-Out' AND check_in_date <= DATE '{_AS_OF}' AND {SEGMENT_CASE} IS NOT NULL GROUP BY ALL
), steps AS (SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM stays)"""

GUEST_RETURN_CURVE_SQL = f"""WITH {_STAYS}, away AS (
  SELECT job_category, threshold, next, COALESCE(next, DATE '{_AS_OF}') - day AS days FROM steps
), ended AS (SELECT job_category, threshold, days, count(*) AS returned FROM away WHERE next IS NOT NULL GROUP BY ALL
), risk AS (
  SELECT e.*, (SELECT count(*) FROM away a WHERE a.job_category = e.job_category AND a.days >= e.days) AS at_risk FROM ended e
)
SELECT job_category, days::INTEGER AS days_away, at_risk, returned,
  product(1 - returned / at_risk) OVER (PARTITION BY job_category ORDER BY days) AS share_away, days > threshold AS past_threshold
FROM risk
"""

CAMPAIGN_RETENTION_ROI_SQL = f"""WITH {_STAYS}, due AS (
  SELECT *, day + threshold::INTEGER + 1 + (7 - (isodow(day + threshold::INTEGER + 1) - 1)::INTEGER) % 7 AS offer_date FROM steps
), made AS (
  SELECT * FROM due WHERE offer_date <= DATE '2024-12-02' AND (next IS NULL OR next > offer_date)
), outcome AS (
  SELECT m.customer_id, m.job_category, m.offer_date, count(s.day) > 0 AS converted, COALESCE(sum(s.spent), 0) AS saved
  FROM made m LEFT JOIN stays s ON s.customer_id = m.customer_id AND s.day - m.offer_date BETWEEN 1 AND 30 GROUP BY ALL
)
SELECT offer_date, job_category, count(*) AS offers, count(*) FILTER (WHERE converted) AS converted,
  count(*) FILTER (WHERE converted) / count(*) AS conversion_rate, sum(saved)::DOUBLE AS saved_revenue,
  20.0::DOUBLE * count(*) AS incentive_cost, sum(saved)::DOUBLE - 20.0::DOUBLE * count(*) AS retention_roi
FROM outcome GROUP BY ALL
"""

SUPPORT_TEXT_FEATURES_SQL = f"""WITH {_base(_AS_OF)}, logs AS (
  SELECT DISTINCT interaction_id, customer_id, log_text FROM support_logs
  WHERE date::DATE <= DATE '{_AS_OF}' AND customer_id IN (SELECT customer_id FROM labels)
), terms AS (
  SELECT customer_id, unnest(regexp_extract_all(lower(log_text), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) AS term FROM logs
), counts AS (SELECT customer_id, term, count(*) AS occurrences FROM terms GROUP BY ALL)
SELECT customer_id, term, occurrences, count(*) OVER (PARTITION BY term) AS customers_with_term,
  occurrences * ln((1 + (SELECT count(DISTINCT customer_id) FROM counts)) / (1 + count(*) OVER (PARTITION BY term))) AS weight
FROM counts
"""
