"""Column expressions shared by the operators; all are built-in Spark functions."""

from carepath.functions.text import strip_upper
from carepath.functions.timefns import add_days, day_bucket, day_diff, hours_between, month_text, sub_hours

__all__ = ["add_days", "day_bucket", "day_diff", "hours_between", "month_text", "strip_upper", "sub_hours"]
