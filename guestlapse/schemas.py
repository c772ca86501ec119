"""Declared schemas of the raw, batch and store tables."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job_category", T.StringType()),
    ]
)

_BOOKING_BODY = [
    T.StructField("check_in_date", T.DateType()),
    T.StructField("check_out_date", T.DateType()),
    T.StructField("amount_spent", T.DoubleType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("booking_channel", T.StringType()),
    T.StructField("num_adults", T.IntegerType()),
    T.StructField("num_children", T.IntegerType()),
    T.StructField("special_requests", T.StringType()),
    T.StructField("status", T.StringType()),
]

BOOKINGS = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        *_BOOKING_BODY,
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

SUPPORT_LOGS = T.StructType(
    [
        T.StructField("interaction_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("log_text", T.StringType()),
    ]
)

CUSTOMER_BATCH = T.StructType(
    [
        T.StructField("signup_ref", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job_category", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

BOOKING_BATCH = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("signup_ref", T.StringType()),
        *_BOOKING_BODY,
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CHURN_PREDICTIONS = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("is_churned", T.IntegerType()),
    ]
)

TABLES = {
    "customers": CUSTOMERS,
    "bookings": BOOKINGS,
    "support_logs": SUPPORT_LOGS,
    "customer_batch": CUSTOMER_BATCH,
    "booking_batch": BOOKING_BATCH,
    "churn_predictions": CHURN_PREDICTIONS,
}

# Columns that the store requires to be filled (special_requests may be null).
BOOKING_COLUMNS = [f.name for f in BOOKINGS.fields]
BOOKING_VALUE_COLUMNS = [f.name for f in BOOKINGS.fields if f.name not in ("booking_id", "updated_at")]

MASTER = T.StructType(
    [
        T.StructField("is_churned", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("job_category", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("frequency_total_bookings", T.LongType()),
        T.StructField("frequency_cancelled_bookings", T.LongType()),
        T.StructField("frequency_noshow_bookings", T.LongType()),
        T.StructField("cancellation_rate", T.DoubleType()),
        T.StructField("monetary_total_spent", T.DoubleType()),
        T.StructField("monetary_avg_per_booking", T.DoubleType()),
        T.StructField("monetary_max_booking", T.DoubleType()),
        T.StructField("monetary_avg_per_night", T.DoubleType()),
        T.StructField("total_nights_stayed", T.LongType()),
        T.StructField("avg_nights_per_stay", T.DoubleType()),
        T.StructField("frequency_bookings_per_year", T.DoubleType()),
        T.StructField("avg_spend_per_booking", T.DoubleType()),
        T.StructField("engagement_score", T.DoubleType()),
        T.StructField("value_tier", T.StringType()),
    ]
)
MASTER_COLUMNS = [f.name for f in MASTER.fields]

RFM_COLUMNS = [
    "customer_id",
    "job_category",
    "age",
    "recency_days",
    "frequency_total_bookings",
    "frequency_cancelled_bookings",
    "frequency_noshow_bookings",
    "monetary_total_spent",
    "monetary_avg_per_booking",
    "monetary_max_booking",
    "total_nights_stayed",
    "avg_nights_per_stay",
    "cancellation_rate",
    "monetary_avg_per_night",
    "frequency_bookings_per_year",
]

LABEL_COLUMNS = [
    "customer_id",
    "job_category",
    "last_booking_date",
    "days_since_last_booking",
    "churn_threshold",
    "is_churned",
]
