"""Column expressions shared by the jobs. All are native Spark expressions (no Python UDFs)."""

from wattbook.functions.columns import (
    clean_amount,
    completion_day,
    epoch_day,
    epoch_seconds,
    epoch_to_text,
    epoch_to_reading_text,
    fallback,
    fiscal_bounds,
    hour_start,
    interval_key,
    interval_start,
    numeric_code,
    reading_day,
    reading_hour,
    reading_month,
    whole_units,
    yes_no,
)

__all__ = [
    "clean_amount",
    "completion_day",
    "epoch_day",
    "epoch_seconds",
    "epoch_to_text",
    "epoch_to_reading_text",
    "fallback",
    "fiscal_bounds",
    "hour_start",
    "interval_key",
    "interval_start",
    "numeric_code",
    "reading_day",
    "reading_hour",
    "reading_month",
    "whole_units",
    "yes_no",
]
