"""Column expressions shared by the reports: exact arithmetic and calendar fields."""

from marketlens.functions.exact import (
    MICROS_PER_DAY,
    cents,
    days,
    div_round,
    fractional_days,
    mean_days,
    money,
    money_mean,
    money_total,
    pct,
)
from marketlens.functions.timecols import (
    WEEKDAY_NAMES,
    hour_label,
    micros_between,
    month_index,
    month_label,
    month_start,
    weekday_name,
    weekday_number,
)

__all__ = [
    "MICROS_PER_DAY",
    "WEEKDAY_NAMES",
    "cents",
    "days",
    "div_round",
    "fractional_days",
    "hour_label",
    "mean_days",
    "micros_between",
    "money",
    "money_mean",
    "money_total",
    "month_index",
    "month_label",
    "month_start",
    "pct",
    "weekday_name",
    "weekday_number",
]
