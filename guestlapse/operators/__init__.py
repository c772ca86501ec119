"""Reusable DataFrame operators: latest versions, distributed ranking and running totals, exact quantiles."""
