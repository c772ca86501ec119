"""Reference SQL (DuckDB dialect) for the data-quality audits."""

from __future__ import annotations

_ROOMS = "('Queen Bed', 'King Bed', 'Suite')"
_CHANNELS = "('Direct Website', 'Agent', 'OTA (Booking.com)', 'Walk-in')"
_STATUSES = "('Checked-Out', 'Cancelled', 'No-Show')"
_SEGMENTS = "('business_traveler', 'vacation_traveler', 'occasional_visitor')"

DQ_BOOKING_VALUES_SQL = f"""
SELECT booking_id, 'customer_id' AS rule_name, customer_id::VARCHAR AS bad_value FROM bookings WHERE customer_id <= 0
UNION ALL SELECT booking_id, 'amount_spent', amount_spent::VARCHAR FROM bookings WHERE amount_spent < 0 OR amount_spent > 5000
UNION ALL SELECT booking_id, 'num_adults', num_adults::VARCHAR FROM bookings WHERE num_adults NOT BETWEEN 1 AND 10
UNION ALL SELECT booking_id, 'num_children', num_children::VARCHAR FROM bookings WHERE num_children NOT BETWEEN 0 AND 10
UNION ALL SELECT booking_id, 'room_type', room_type FROM bookings WHERE room_type NOT IN {_ROOMS}
UNION ALL SELECT booking_id, 'booking_channel', booking_channel FROM bookings WHERE booking_channel NOT IN {_CHANNELS}
UNION ALL SELECT booking_id, 'status', status FROM bookings WHERE status NOT IN {_STATUSES}
"""

DQ_CUSTOMER_VALUES_SQL = f"""
SELECT customer_id, 'age' AS rule_name, age::VARCHAR AS bad_value FROM customers WHERE age NOT BETWEEN 18 AND 100
UNION ALL SELECT customer_id, 'job_category', job_category FROM customers WHERE job_category NOT IN {_SEGMENTS}
"""

DQ_DATE_ORDER_SQL = """
SELECT count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE check_out_date <= check_in_date)::BIGINT AS failed_rows,
  count(*) FILTER (WHERE check_out_date <= check_in_date) = 0 AS passed
FROM bookings
"""

DQ_STAY_LENGTH_SQL = """
SELECT (check_out_date - check_in_date)::INTEGER AS nights, count(*)::BIGINT AS booking_rows
FROM bookings WHERE (check_out_date - check_in_date) NOT BETWEEN 1 AND 30 GROUP BY 1
"""

DQ_DUPLICATE_KEYS_SQL = """
SELECT 'bookings' AS table_name, booking_id AS key_value, count(*)::BIGINT AS occurrences,
  count(DISTINCT bookings)::BIGINT AS distinct_rows
FROM bookings GROUP BY booking_id HAVING count(*) > 1
UNION ALL
SELECT 'customers', customer_id::VARCHAR, count(*)::BIGINT, count(DISTINCT customers)::BIGINT
FROM customers GROUP BY customer_id HAVING count(*) > 1
"""

DQ_SUPPORT_LOGS_SQL = """
WITH c AS (
  SELECT count(*)::BIGINT AS total_rows,
    count(*) FILTER (WHERE log_text IS NULL)::BIGINT AS null_text_rows,
    count(*) FILTER (WHERE log_text = '')::BIGINT AS empty_text_rows,
    count(*) FILTER (WHERE customer_id <= 0)::BIGINT AS bad_customer_rows,
    count(*) FILTER (WHERE customer_id IS NULL OR date IS NULL)::BIGINT AS null_key_rows
  FROM support_logs
)
SELECT true AS columns_ok, *, (null_text_rows + empty_text_rows + bad_customer_rows + null_key_rows) = 0 AS passed FROM c
"""

DQ_SCHEMA_SQL = """
SELECT 'customers' AS table_name, c AS column_name, true AS is_present, true AS type_ok, n::BIGINT AS null_rows, n = 0 AS passed
FROM (SELECT unnest(['customer_id', 'join_date', 'age', 'job_category']) AS c,
  unnest([count(*) FILTER (WHERE customer_id IS NULL), count(*) FILTER (WHERE join_date IS NULL),
          count(*) FILTER (WHERE age IS NULL), count(*) FILTER (WHERE job_category IS NULL)]) AS n FROM customers)
UNION ALL
SELECT 'bookings', c, true, true, n::BIGINT, n = 0 OR c = 'special_requests'
FROM (SELECT unnest(['booking_id', 'customer_id', 'check_in_date', 'check_out_date', 'amount_spent', 'room_type',
    'booking_channel', 'num_adults', 'num_children', 'special_requests', 'status']) AS c,
  unnest([count(*) FILTER (WHERE booking_id IS NULL), count(*) FILTER (WHERE customer_id IS NULL),
    count(*) FILTER (WHERE check_in_date IS NULL), count(*) FILTER (WHERE check_out_date IS NULL),
    count(*) FILTER (WHERE amount_spent IS NULL), count(*) FILTER (WHERE room_type IS NULL),
    count(*) FILTER (WHERE booking_channel IS NULL), count(*) FILTER (WHERE num_adults IS NULL),
    count(*) FILTER (WHERE num_children IS NULL), count(*) FILTER (WHERE special_requests IS NULL),
    count(*) FILTER (WHERE status IS NULL)]) AS n FROM bookings)
UNION ALL
SELECT 'support_logs', c, true, true, n::BIGINT, n = 0
FROM (SELECT unnest(['customer_id', 'date', 'log_text']) AS c,
  unnest([count(*) FILTER (WHERE customer_id IS NULL), count(*) FILTER (WHERE date IS NULL),
          count(*) FILTER (WHERE log_text IS NULL)]) AS n FROM support_logs)
"""

DQ_CONSTRAINTS_SQL = """
WITH known AS (SELECT DISTINCT customer_id FROM customers),
pk AS (
  SELECT 'customers' AS table_name, COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS v
    FROM (SELECT count(*) AS n FROM customers GROUP BY customer_id)
  UNION ALL SELECT 'bookings', COALESCE(sum(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT count(*) AS n FROM bookings GROUP BY booking_id)
  UNION ALL SELECT 'support_logs', COALESCE(sum(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT count(*) AS n FROM support_logs GROUP BY interaction_id)
)
SELECT table_name, 'primary_key' AS constraint_name, v::BIGINT AS violating_rows FROM pk
UNION ALL SELECT 'customers', 'not_null', count(*) FILTER (WHERE customer_id IS NULL OR join_date IS NULL
  OR age IS NULL OR job_category IS NULL) FROM customers
UNION ALL SELECT 'customers', 'job_category_length', count(*) FILTER (WHERE length(job_category) > 50) FROM customers
UNION ALL SELECT 'bookings', 'not_null', count(*) FILTER (WHERE booking_id IS NULL OR customer_id IS NULL
  OR check_in_date IS NULL OR check_out_date IS NULL OR amount_spent IS NULL OR room_type IS NULL
  OR booking_channel IS NULL OR num_adults IS NULL OR num_children IS NULL OR status IS NULL) FROM bookings
UNION ALL SELECT 'bookings', 'foreign_key', count(*) FROM bookings
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM known)
UNION ALL SELECT 'bookings', 'room_type_length', count(*) FILTER (WHERE length(room_type) > 50) FROM bookings
UNION ALL SELECT 'bookings', 'booking_channel_length', count(*) FILTER (WHERE length(booking_channel) > 50) FROM bookings
UNION ALL SELECT 'bookings', 'special_requests_length', count(*) FILTER (WHERE length(special_requests) > 100) FROM bookings
UNION ALL SELECT 'bookings', 'status_length', count(*) FILTER (WHERE length(status) > 20) FROM bookings
UNION ALL SELECT 'support_logs', 'not_null', count(*) FILTER (WHERE interaction_id IS NULL OR customer_id IS NULL
  OR date IS NULL OR log_text IS NULL) FROM support_logs
UNION ALL SELECT 'support_logs', 'foreign_key', count(*) FROM support_logs
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM known)
"""

DQ_BATCH_AUDIT_SQL = f"""
WITH refs AS (SELECT signup_ref, count(*) AS n FROM customer_batch GROUP BY signup_ref)
SELECT 'customer_batch' AS table_name, 'age' AS rule_name,
  count(*) FILTER (WHERE age NOT BETWEEN 18 AND 100)::BIGINT AS failed_rows FROM customer_batch
UNION ALL SELECT 'customer_batch', 'job_category', count(*) FILTER (WHERE job_category NOT IN {_SEGMENTS}) FROM customer_batch
UNION ALL SELECT 'customer_batch', 'repeated_ref', COALESCE(sum(n) FILTER (WHERE n > 1), 0) FROM refs
UNION ALL SELECT 'booking_batch', 'no_guest', count(*) FILTER (WHERE customer_id IS NULL AND signup_ref IS NULL) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'unknown_customer', count(*) FILTER (WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers)) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'unknown_signup', count(*) FILTER (WHERE customer_id IS NULL AND signup_ref IS NOT NULL
  AND signup_ref NOT IN (SELECT signup_ref FROM customer_batch)) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'missing_id', count(*) FILTER (WHERE booking_id IS NULL) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'customer_id', count(*) FILTER (WHERE customer_id <= 0) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'amount_spent', count(*) FILTER (WHERE amount_spent < 0 OR amount_spent > 5000) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'num_adults', count(*) FILTER (WHERE num_adults NOT BETWEEN 1 AND 10) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'num_children', count(*) FILTER (WHERE num_children NOT BETWEEN 0 AND 10) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'room_type', count(*) FILTER (WHERE room_type NOT IN {_ROOMS}) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'booking_channel', count(*) FILTER (WHERE booking_channel NOT IN {_CHANNELS}) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'status', count(*) FILTER (WHERE status NOT IN {_STATUSES}) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'date_order', count(*) FILTER (WHERE check_out_date <= check_in_date) FROM booking_batch
UNION ALL SELECT 'booking_batch', 'nights', count(*) FILTER (WHERE (check_out_date - check_in_date) NOT BETWEEN 1 AND 30) FROM booking_batch
"""

QUALITY_AUDIT_SQL = f"""
WITH counts AS (
  SELECT 'bookings' AS table_name, 'schema' AS rule_name, 1 AS rule_order, count(*) FILTER (WHERE booking_id IS NULL
    OR customer_id IS NULL OR check_in_date IS NULL OR check_out_date IS NULL OR amount_spent IS NULL
    OR room_type IS NULL OR booking_channel IS NULL OR num_adults IS NULL OR num_children IS NULL
    OR status IS NULL OR updated_at IS NULL) AS failed_rows FROM bookings
  UNION ALL SELECT 'bookings', 'values', 2, count(*) FILTER (WHERE customer_id <= 0 OR amount_spent < 0
    OR amount_spent > 5000 OR num_adults NOT BETWEEN 1 AND 10 OR num_children NOT BETWEEN 0 AND 10
    OR room_type NOT IN {_ROOMS} OR booking_channel NOT IN {_CHANNELS} OR status NOT IN {_STATUSES}) FROM bookings
  UNION ALL SELECT 'bookings', 'date_order', 3, count(*) FILTER (WHERE check_out_date <= check_in_date) FROM bookings
  UNION ALL SELECT 'bookings', 'duplicate_ids', 4, COALESCE(sum(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT count(*) AS n FROM bookings GROUP BY booking_id)
  UNION ALL SELECT 'bookings', 'nights', 5, count(*) FILTER (WHERE (check_out_date - check_in_date) NOT BETWEEN 1 AND 30) FROM bookings
  UNION ALL SELECT 'customers', 'schema', 1, count(*) FILTER (WHERE customer_id IS NULL OR join_date IS NULL
    OR age IS NULL OR job_category IS NULL) FROM customers
  UNION ALL SELECT 'customers', 'values', 2, count(*) FILTER (WHERE age NOT BETWEEN 18 AND 100
    OR job_category NOT IN {_SEGMENTS}) FROM customers
  UNION ALL SELECT 'customers', 'duplicate_ids', 3, COALESCE(sum(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT count(*) AS n FROM customers GROUP BY customer_id)
  UNION ALL SELECT 'support_logs', 'schema', 1, count(*) FILTER (WHERE customer_id IS NULL OR date IS NULL) FROM support_logs
  UNION ALL SELECT 'support_logs', 'text', 2, count(*) FILTER (WHERE log_text IS NULL OR log_text = '') FROM support_logs
  UNION ALL SELECT 'support_logs', 'customer_id', 3, count(*) FILTER (WHERE customer_id <= 0) FROM support_logs
)
SELECT table_name, rule_name, rule_order::INTEGER AS rule_order, failed_rows::BIGINT AS failed_rows,
  COALESCE(rule_order = min(CASE WHEN failed_rows > 0 THEN rule_order END) OVER (PARTITION BY table_name), false)
    AS is_first_failure
FROM counts
"""

QUARANTINE_BOOKINGS_SQL = f"""
WITH cur AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
), checked AS (
  SELECT booking_id, updated_at, list_filter([
    CASE WHEN booking_id IS NULL OR customer_id IS NULL OR check_in_date IS NULL OR check_out_date IS NULL
      OR amount_spent IS NULL OR room_type IS NULL OR booking_channel IS NULL OR num_adults IS NULL
      OR num_children IS NULL OR status IS NULL OR updated_at IS NULL THEN 'null_field' END,
    CASE WHEN customer_id <= 0 THEN 'customer_id' END,
    CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer' END,
    CASE WHEN amount_spent < 0 OR amount_spent > 5000 THEN 'amount' END,
    CASE WHEN num_adults NOT BETWEEN 1 AND 10 THEN 'adults' END,
    CASE WHEN num_children NOT BETWEEN 0 AND 10 THEN 'children' END,
    CASE WHEN room_type NOT IN {_ROOMS} THEN 'room_type' END,
    CASE WHEN booking_channel NOT IN {_CHANNELS} THEN 'channel' END,
    CASE WHEN status NOT IN {_STATUSES} THEN 'status' END,
    CASE WHEN check_out_date <= check_in_date THEN 'date_order' END,
    CASE WHEN (check_out_date - check_in_date) NOT BETWEEN 1 AND 30 THEN 'nights' END,
    CASE WHEN length(special_requests) > 100 THEN 'request_length' END], lambda x: x IS NOT NULL) AS reasons
  FROM cur
)
SELECT booking_id, updated_at, len(reasons) = 0 AS is_valid, reasons FROM checked
"""

TABLE_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count FROM customers
UNION ALL SELECT 'bookings', count(*) FROM bookings
UNION ALL SELECT 'support_logs', count(*) FROM support_logs
UNION ALL SELECT 'customer_batch', count(*) FROM customer_batch
UNION ALL SELECT 'booking_batch', count(*) FROM booking_batch
UNION ALL SELECT 'churn_predictions', count(*) FROM churn_predictions
"""
