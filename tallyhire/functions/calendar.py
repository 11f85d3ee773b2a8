"""Date keys, day-first parsing and April-start fiscal calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# First month of the fiscal year (April).
FISCAL_START_MONTH = 4


def date_key(d: Column, unknown: int | None = None) -> Column:
    """yyyymmdd integer of a date or timestamp; null stays null unless `unknown` is given."""
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
    return key if unknown is None else F.coalesce(key, F.lit(unknown).cast("int"))


def date_from_key(key: Column) -> Column:
    """Date of a yyyymmdd key; -1 and null give null."""
    return F.when(key > 0, F.to_date(key.cast("string"), "yyyyMMdd"))


def parse_day_first_time(text: Column) -> Column:
    """'d/m/yyyy H:MM' text as a time without zone; null when it is not one."""
    return F.try_to_timestamp(text, F.lit("d/M/yyyy H:mm")).cast("timestamp_ntz")


def parse_day_first(text: Column) -> Column:
    """Parse 'dd/mm/yyyy' with or without leading zeros ('3/7/2024' is 3 July 2024)."""
    return F.to_date(text, "d/M/yyyy")


def parse_year_month(text: Column) -> Column:
    """First day of a 'yyyy-mm' month."""
    return F.to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd")


def fiscal_year_number(d: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1).cast("int")


def fiscal_period_number(d: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    # Month 4 -> period 1 ... month 3 -> period 12 for an April start.
    return (F.pmod(F.month(d) - start_month, F.lit(12)) + 1).cast("int")


def fiscal_quarter_number(d: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    return ((fiscal_period_number(d, start_month) - 1).cast("int") / 3).cast("int") + 1


def fiscal_year_label(fy: Column) -> Column:
    """'FY26/27' for the fiscal year starting in 2026."""
    return F.concat(
        F.lit("FY"),
        F.lpad(F.pmod(fy, F.lit(100)).cast("string"), 2, "0"),
        F.lit("/"),
        F.lpad(F.pmod(fy + 1, F.lit(100)).cast("string"), 2, "0"),
    )


def fiscal_quarter_label(q: Column) -> Column:
    return F.concat(F.lit("FQ"), q.cast("string"))


def fiscal_period_label(p: Column) -> Column:
    return F.concat(F.lit("P"), F.lpad(p.cast("string"), 2, "0"))
