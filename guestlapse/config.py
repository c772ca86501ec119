"""Business rules of the churn project: segments, thresholds and valid values."""

from __future__ import annotations

import datetime as dt

# Default reference date: the day after the last day of the stored history.
DEFAULT_AS_OF = dt.date(2025, 1, 6)
# Default date for point-in-time features and labels.
DEFAULT_PAST_AS_OF = dt.date(2024, 7, 1)

# Customer segments and the days without a completed stay after which a guest
# of that segment counts as churned.
CHURN_THRESHOLD_DAYS = {
    "business_traveler": 180,
    "vacation_traveler": 90,
    "occasional_visitor": 365,
}
SEGMENTS = tuple(CHURN_THRESHOLD_DAYS)

# Booking status values.
COMPLETED = "Checked-Out"
CANCELLED = "Cancelled"
NO_SHOW = "No-Show"
STATUSES = (COMPLETED, CANCELLED, NO_SHOW)

# Valid room types and booking channels.
ROOM_TYPES = ("Queen Bed", "King Bed", "Suite")
BOOKING_CHANNELS = ("Direct Website", "Agent", "OTA (Booking.com)", "Walk-in")

# Value-rule bounds (inclusive).
AGE_RANGE = (18, 100)
AMOUNT_RANGE = (0.0, 5000.0)
ADULTS_RANGE = (1, 10)
CHILDREN_RANGE = (0, 10)
NIGHTS_RANGE = (1, 30)

# Declared text lengths of the store tables.
MAX_SEGMENT_LENGTH = 50
MAX_ROOM_TYPE_LENGTH = 50
MAX_CHANNEL_LENGTH = 50
MAX_REQUEST_LENGTH = 100
MAX_STATUS_LENGTH = 20

# Rolling retention of bookings and support logs.
RETENTION_DAYS = 1825

# Feature constants: smoothing added to denominators, and the years of
# history over which completed stays are spread for a yearly rate.
RATE_EPSILON = 0.001
HISTORY_YEARS = 4
NO_BOOKING_RECENCY = 9999

# Training set-up.
SEED = 42
HOLDOUT_SHARE = 0.4
SMOTE_TARGET_RATIO = 0.6
SMOTE_NEIGHBOURS = 5
PROBABILITY_THRESHOLD = 0.5

VALUE_TIERS = ("Low", "Medium", "High", "VIP")

# The 17 model features, in model order.
MODEL_FEATURES = (
    "age",
    "recency_days",
    "frequency_total_bookings",
    "frequency_cancelled_bookings",
    "frequency_noshow_bookings",
    "cancellation_rate",
    "monetary_total_spent",
    "monetary_avg_per_booking",
    "monetary_max_booking",
    "monetary_avg_per_night",
    "total_nights_stayed",
    "avg_nights_per_stay",
    "frequency_bookings_per_year",
    "avg_spend_per_booking",
    "engagement_score",
    "job_category_encoded",
    "value_tier_encoded",
)
# Positions (from 0) of the integer-valued model features.
INTEGER_FEATURES = (0, 1, 2, 3, 4, 10, 15, 16)
