"""Column expressions shared by the operators; all are built-in Spark expressions."""

from tiffin.functions.numeric import pct, rounded_mean, rounded_ratio
from tiffin.functions.timeofday import hour_of, minutes_between, month_label, weekday_name

__all__ = ["pct", "rounded_mean", "rounded_ratio", "hour_of", "minutes_between", "month_label",
           "weekday_name"]
