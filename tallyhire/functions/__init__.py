"""Column expressions shared by the warehouse builds (JVM-side, codegen friendly)."""

from tallyhire.functions.calendar import (
    date_key,
    date_from_key,
    fiscal_period_label,
    fiscal_quarter_label,
    fiscal_year_label,
    fiscal_year_number,
    fiscal_period_number,
    fiscal_quarter_number,
    parse_day_first,
    parse_year_month,
)
from tallyhire.functions.keys import composite_id
from tallyhire.functions.money import ratio, to_money
from tallyhire.functions.text import salary_tokens, salary_max, salary_min

__all__ = [
    "composite_id",
    "date_key",
    "date_from_key",
    "fiscal_period_label",
    "fiscal_quarter_label",
    "fiscal_year_label",
    "fiscal_year_number",
    "fiscal_period_number",
    "fiscal_quarter_number",
    "parse_day_first",
    "parse_year_month",
    "ratio",
    "to_money",
    "salary_tokens",
    "salary_max",
    "salary_min",
]
