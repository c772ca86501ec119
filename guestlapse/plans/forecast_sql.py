"""Reference SQL (DuckDB dialect) for the churn forecast: the point-in-time queries, once per month end."""

from __future__ import annotations

import datetime as dt

from guestlapse.plans.features_sql import _RFM_COLS, _base
from guestlapse.plans.forecast import FIRST_SNAPSHOT, HORIZON_DAYS, LAST_SNAPSHOT, OUTCOME, month_ends


def _snapshot(s: dt.date) -> str:
    later = s + dt.timedelta(days=HORIZON_DAYS)
    stays = ", ".join(f"count(*) FILTER (WHERE DATE '{s}' - check_in_date < {w})::BIGINT AS stays_{w}d" for w in (90, 180, 365))
    return f"""(
WITH {_base(str(s), True)}, recent AS (
  SELECT customer_id, {stays},
    COALESCE(sum(amount_spent) FILTER (WHERE DATE '{s}' - check_in_date < 365), 0)::DOUBLE AS spent_365d
  FROM cur_b WHERE status = 'Checked-Out' GROUP BY customer_id
), outcome AS (WITH {_base(str(later), True)} SELECT customer_id, is_churned AS {OUTCOME} FROM labels)
SELECT DATE '{s}' AS snapshot_date, {_RFM_COLS.replace("customer_id, job_category", "customer_id, rfm.job_category")},
  stays_90d, stays_180d, stays_365d, spent_365d, {OUTCOME}
FROM rfm JOIN recent USING (customer_id) JOIN outcome USING (customer_id)
WHERE customer_id IN (SELECT customer_id FROM labels WHERE is_churned = 0)
)"""


CHURN_FORECAST_PANEL_SQL = "\nUNION ALL\n".join(map(_snapshot, month_ends(FIRST_SNAPSHOT, LAST_SNAPSHOT)))
