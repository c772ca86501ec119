"""Reference SQL (DuckDB dialect) for the weekly batch operators, retention and store jobs."""

from __future__ import annotations

_CUTOFF = "(DATE '2025-01-06' - INTERVAL 1825 DAY)::DATE"

ASSIGN_CUSTOMER_KEYS_SQL = """
WITH latest AS (
  SELECT * FROM customer_batch
  QUALIFY row_number() OVER (PARTITION BY signup_ref ORDER BY received_at DESC) = 1
)
SELECT signup_ref,
  (SELECT max(customer_id) FROM customers) + row_number() OVER (ORDER BY signup_ref) AS customer_id,
  join_date, age, job_category
FROM latest
"""

RESOLVE_BATCH_GUESTS_SQL = f"""
WITH latest AS (
  SELECT * FROM customer_batch
  QUALIFY row_number() OVER (PARTITION BY signup_ref ORDER BY received_at DESC) = 1
), keys AS (
  SELECT signup_ref, (SELECT max(customer_id) FROM customers) + row_number() OVER (ORDER BY signup_ref) AS new_id
  FROM latest
), rows AS (SELECT DISTINCT * FROM booking_batch)
SELECT r.booking_id, r.received_at, r.customer_id AS given_customer_id, r.signup_ref,
  CASE WHEN r.customer_id IS NOT NULL AND r.customer_id IN (SELECT customer_id FROM customers) THEN 'stored'
    WHEN r.customer_id IS NOT NULL THEN 'unknown_customer'
    WHEN r.signup_ref IS NOT NULL AND k.new_id IS NOT NULL THEN 'signup'
    WHEN r.signup_ref IS NOT NULL THEN 'unknown_signup' ELSE 'no_guest' END AS resolution,
  CASE WHEN r.customer_id IS NOT NULL AND r.customer_id IN (SELECT customer_id FROM customers) THEN r.customer_id
    WHEN r.customer_id IS NULL THEN k.new_id END AS resolved_customer_id
FROM rows r LEFT JOIN keys k USING (signup_ref)
"""

BOOKING_UPSERT_SQL = """
WITH candidates AS (
  SELECT * FROM bookings
  UNION ALL
  SELECT booking_id, customer_id, check_in_date, check_out_date, amount_spent, room_type, booking_channel,
    num_adults, num_children, special_requests, status, received_at AS updated_at
  FROM booking_batch WHERE booking_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY booking_id
  ORDER BY updated_at DESC, amount_spent DESC NULLS LAST, status DESC NULLS LAST) = 1
"""

RESENT_BOOKING_CHANGES_SQL = """
WITH cur AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
), rows AS (SELECT DISTINCT * FROM booking_batch)
SELECT r.booking_id, r.received_at,
  list_filter([
    CASE WHEN r.customer_id IS DISTINCT FROM c.customer_id THEN 'customer_id' END,
    CASE WHEN r.check_in_date IS DISTINCT FROM c.check_in_date THEN 'check_in_date' END,
    CASE WHEN r.check_out_date IS DISTINCT FROM c.check_out_date THEN 'check_out_date' END,
    CASE WHEN r.amount_spent IS DISTINCT FROM c.amount_spent THEN 'amount_spent' END,
    CASE WHEN r.room_type IS DISTINCT FROM c.room_type THEN 'room_type' END,
    CASE WHEN r.booking_channel IS DISTINCT FROM c.booking_channel THEN 'booking_channel' END,
    CASE WHEN r.num_adults IS DISTINCT FROM c.num_adults THEN 'num_adults' END,
    CASE WHEN r.num_children IS DISTINCT FROM c.num_children THEN 'num_children' END,
    CASE WHEN r.special_requests IS DISTINCT FROM c.special_requests THEN 'special_requests' END,
    CASE WHEN r.status IS DISTINCT FROM c.status THEN 'status' END], lambda x: x IS NOT NULL) AS changed_columns,
  c.status AS stored_status, r.status AS batch_status, r.amount_spent - c.amount_spent AS amount_change
FROM rows r JOIN cur c USING (booking_id)
"""

RETENTION_WINDOW_SQL = f"""
SELECT 'bookings' AS source, booking_id AS record_id, customer_id, check_in_date AS record_date
FROM bookings WHERE check_in_date >= {_CUTOFF}
UNION ALL
SELECT 'support_logs', interaction_id, customer_id, date::DATE
FROM support_logs WHERE date >= {_CUTOFF}::TIMESTAMP
"""

PRUNE_CUSTOMERS_SQL = f"""
WITH pruned AS (
  SELECT DISTINCT customer_id FROM customers
  WHERE customer_id NOT IN (SELECT customer_id FROM bookings WHERE check_in_date >= {_CUTOFF})
)
SELECT p.customer_id, (SELECT count(*) FROM support_logs s
  WHERE s.customer_id = p.customer_id AND s.date >= {_CUTOFF}::TIMESTAMP)::BIGINT AS log_rows
FROM pruned p
"""

_RETAINED = f"""
kept_b AS (SELECT * FROM bookings WHERE check_in_date >= {_CUTOFF}),
pruned AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM kept_b)),
kept_c AS (SELECT * FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM pruned)),
kept_s AS (
  SELECT * FROM support_logs WHERE date >= {_CUTOFF}::TIMESTAMP
    AND (customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM pruned))
)"""

RETENTION_CLEANUP_SQL = f"""WITH {_RETAINED}
SELECT 'customers' AS table_name, ((SELECT count(*) FROM customers) - count(*))::BIGINT AS deleted_rows,
  count(*)::BIGINT AS remaining_rows FROM kept_c
UNION ALL SELECT 'bookings', (SELECT count(*) FROM bookings) - count(*), count(*) FROM kept_b
UNION ALL SELECT 'support_logs', (SELECT count(*) FROM support_logs) - count(*), count(*) FROM kept_s
"""

HISTORICAL_LOAD_SQL = """
SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count FROM customers
UNION ALL SELECT 'bookings', count(*) FROM bookings
UNION ALL SELECT 'support_logs', count(*) FROM support_logs
"""

WEEKLY_REFRESH_SQL = f"""WITH {_RETAINED},
latest AS (
  SELECT * FROM customer_batch
  QUALIFY row_number() OVER (PARTITION BY signup_ref ORDER BY received_at DESC) = 1
),
keys AS (
  SELECT signup_ref, (SELECT max(customer_id) FROM customers) + row_number() OVER (ORDER BY signup_ref) AS new_id
  FROM latest
),
after_c AS (SELECT customer_id FROM kept_c UNION ALL SELECT new_id FROM keys),
rows AS (
  SELECT DISTINCT b.*, COALESCE(b.customer_id, k.new_id) AS guest,
    COALESCE(b.booking_id, 'new:' || md5(CAST(b AS VARCHAR))) AS bid
  FROM booking_batch b LEFT JOIN keys k USING (signup_ref)
),
accepted AS (
  SELECT * FROM rows WHERE guest IN (SELECT customer_id FROM after_c)
  QUALIFY row_number() OVER (PARTITION BY bid
    ORDER BY received_at DESC, amount_spent DESC NULLS LAST, status DESC NULLS LAST) = 1
),
rejected AS (SELECT * FROM rows WHERE guest IS NULL OR guest NOT IN (SELECT customer_id FROM after_c)),
replaced AS (SELECT count(*) AS n FROM kept_b WHERE booking_id IN (SELECT bid FROM accepted))
SELECT 'customers' AS table_name, ((SELECT count(*) FROM customers) - (SELECT count(*) FROM kept_c))::BIGINT AS deleted_rows,
  (SELECT count(*) FROM keys)::BIGINT AS added_rows, (SELECT count(*) FROM after_c)::BIGINT AS remaining_rows
UNION ALL SELECT 'bookings', (SELECT count(*) FROM bookings) - (SELECT count(*) FROM kept_b) + (SELECT n FROM replaced),
  (SELECT count(*) FROM accepted), (SELECT count(*) FROM kept_b) - (SELECT n FROM replaced) + (SELECT count(*) FROM accepted)
UNION ALL SELECT 'support_logs', (SELECT count(*) FROM support_logs) - (SELECT count(*) FROM kept_s), 0,
  (SELECT count(*) FROM kept_s)
UNION ALL SELECT 'quarantine', 0, (SELECT count(*) FROM rejected), (SELECT count(*) FROM rejected)
"""

_PASSING_SIGNUP = "age BETWEEN 18 AND 100 AND job_category IN ('business_traveler', 'vacation_traveler', 'occasional_visitor')"
_PASSING_BOOKING = """check_in_date IS NOT NULL AND check_out_date IS NOT NULL AND received_at IS NOT NULL
  AND amount_spent BETWEEN 0 AND 5000 AND num_adults BETWEEN 1 AND 10 AND num_children BETWEEN 0 AND 10
  AND room_type IN ('Queen Bed', 'King Bed', 'Suite') AND status IN ('Checked-Out', 'Cancelled', 'No-Show')
  AND booking_channel IN ('Direct Website', 'Agent', 'OTA (Booking.com)', 'Walk-in')
  AND check_out_date - check_in_date BETWEEN 1 AND 30
  AND COALESCE(customer_id > 0, true) AND COALESCE(length(special_requests) <= 100, true)"""

VALIDATED_WEEKLY_REFRESH_SQL = f"""
WITH merged AS (
  WITH customer_batch AS (SELECT * FROM main.customer_batch WHERE {_PASSING_SIGNUP}),
  booking_batch AS (SELECT * FROM main.booking_batch WHERE {_PASSING_BOOKING}),
  {WEEKLY_REFRESH_SQL.removeprefix("WITH ")}
), refused AS (
  SELECT 'quarantined_signups' AS table_name, count(*) AS n
  FROM (SELECT DISTINCT * FROM customer_batch WHERE ({_PASSING_SIGNUP}) IS NOT TRUE)
  UNION ALL
  SELECT 'quarantined_bookings', count(*) + (SELECT added_rows FROM merged WHERE table_name = 'quarantine')
  FROM (SELECT DISTINCT * FROM booking_batch WHERE ({_PASSING_BOOKING}) IS NOT TRUE)
)
SELECT * FROM merged WHERE table_name <> 'quarantine'
UNION ALL SELECT table_name, 0, n::BIGINT, n::BIGINT FROM refused
"""
