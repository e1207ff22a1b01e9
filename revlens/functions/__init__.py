"""Column expressions: exact ratios, calendar fields, status tests and display text."""

from .dates import month_name, month_text, period_end, period_start, quarter_label, week_no, year_text
from .numeric import as_money, mean, money_sum, round_div, round_div_double
from .predicates import is_at_risk, is_completed, slice_condition

__all__ = [
    "as_money",
    "is_at_risk",
    "is_completed",
    "mean",
    "money_sum",
    "month_name",
    "month_text",
    "period_end",
    "period_start",
    "quarter_label",
    "round_div",
    "round_div_double",
    "slice_condition",
    "week_no",
    "year_text",
]
