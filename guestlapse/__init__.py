"""guestlapse: hotel guest churn analytics on Spark.

Store maintenance, data-quality audits, RFM features, churn labels, training
splits, class rebalancing, a logistic churn model and its evaluation, all
written as DataFrame, Spark SQL, Spark ML and Structured Streaming jobs.
"""

__version__ = "0.1.0"
