"""Column helpers: text parsing, exact money arithmetic and month labels."""

from vendora.functions.parsing import (
    is_blank, parse_decimal, parse_iso_date, parse_whole, wide_decimal,
)
from vendora.functions.money import half_up_div, month_label

__all__ = [
    "is_blank", "parse_decimal", "parse_iso_date", "parse_whole", "wide_decimal",
    "half_up_div", "month_label",
]
