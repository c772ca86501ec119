"""Reference SQL (DuckDB dialect) for the final state of each streaming job after the whole stream."""

from __future__ import annotations

from guestlapse.plans.features_sql import RFM_FEATURES_SQL

STREAM_BOOKING_INGEST_SQL = "SELECT DISTINCT * FROM bookings"

STREAM_BOOKING_UPSERT_SQL = """
SELECT * FROM bookings
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
"""

STREAM_WEEKLY_STATUS_COUNTS_SQL = """
WITH cur AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
)
SELECT date_trunc('week', check_in_date)::DATE AS week_start, status, count(*)::BIGINT AS bookings
FROM cur GROUP BY 1, 2
"""

STREAM_CUSTOMER_RFM_STATE_SQL = f"""
WITH rfm AS ({RFM_FEATURES_SQL}),
cur AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
)
SELECT * FROM rfm WHERE customer_id IN (SELECT customer_id FROM cur)
"""

STREAM_SUPPORT_LOG_DAILY_SQL = r"""
WITH logs AS (SELECT DISTINCT * FROM support_logs)
SELECT date::DATE AS day, count(DISTINCT interaction_id)::BIGINT AS interactions,
  count(DISTINCT customer_id)::BIGINT AS customers,
  count(DISTINCT interaction_id) FILTER (WHERE log_text IS NULL OR regexp_matches(log_text,
    '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$'))::BIGINT
    AS empty_texts
FROM logs GROUP BY 1
"""

STREAM_INGEST_RESTART_SQL = "SELECT DISTINCT * FROM support_logs"

STREAM_QUARANTINE_BOOKINGS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM booking_batch),
checked AS (
  SELECT booking_id, customer_id, signup_ref, received_at, list_filter([
    CASE WHEN check_in_date IS NULL OR check_out_date IS NULL OR amount_spent IS NULL
      OR room_type IS NULL OR booking_channel IS NULL OR num_adults IS NULL OR num_children IS NULL
      OR status IS NULL OR received_at IS NULL THEN 'null_field' END,
    CASE WHEN customer_id <= 0 THEN 'customer_id' END,
    CASE WHEN (customer_id IS NULL AND (signup_ref IS NULL OR signup_ref NOT IN (SELECT signup_ref FROM customer_batch)))
      OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)) THEN 'no_guest' END,
    CASE WHEN amount_spent < 0 OR amount_spent > 5000 THEN 'amount' END,
    CASE WHEN num_adults NOT BETWEEN 1 AND 10 THEN 'adults' END,
    CASE WHEN num_children NOT BETWEEN 0 AND 10 THEN 'children' END,
    CASE WHEN room_type NOT IN ('Queen Bed', 'King Bed', 'Suite') THEN 'room_type' END,
    CASE WHEN booking_channel NOT IN ('Direct Website', 'Agent', 'OTA (Booking.com)', 'Walk-in') THEN 'channel' END,
    CASE WHEN status NOT IN ('Checked-Out', 'Cancelled', 'No-Show') THEN 'status' END,
    CASE WHEN check_out_date <= check_in_date THEN 'date_order' END,
    CASE WHEN (check_out_date - check_in_date) NOT BETWEEN 1 AND 30 THEN 'nights' END,
    CASE WHEN length(special_requests) > 100 THEN 'request_length' END], lambda x: x IS NOT NULL) AS reasons
  FROM rows
)
SELECT booking_id, customer_id, signup_ref, received_at, len(reasons) = 0 AS is_valid, reasons FROM checked
"""
