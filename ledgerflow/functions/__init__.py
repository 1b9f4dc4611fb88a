"""Column-level helpers shared by the operators."""

from ledgerflow.functions.calendar import month_starts, month_window, period, year_month
from ledgerflow.functions.counters import final_value, floored_totals
from ledgerflow.functions.keys import ELEVEN_DIGITS, is_valid_key, reservation_id
from ledgerflow.functions.text import blank_to_null, render_value, type_label

__all__ = [
    "ELEVEN_DIGITS", "blank_to_null", "final_value", "floored_totals",
    "is_valid_key", "month_starts", "month_window", "period", "render_value", "reservation_id",
    "type_label", "year_month",
]
