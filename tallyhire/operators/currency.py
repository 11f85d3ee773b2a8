"""Currency operators: monthly average rates and conversion to the base currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhire.functions.money import to_money

BASE_CURRENCY = "GBP"


def monthly_average_rate(daily: DataFrame) -> DataFrame:
    """Unweighted mean rate per month and currency, each date once, with the days used."""
    per_day = daily.groupBy("rate_date", "currency_code").agg(F.avg("rate_per_gbp").alias("rate_per_gbp"))
    return (
        per_day.groupBy(F.trunc("rate_date", "month").alias("month_start_date"), "currency_code")
        .agg(F.avg("rate_per_gbp").alias("rate_per_gbp"), F.count("rate_date").alias("rate_days_used"))
    )


def with_identity_rate(monthly: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Add the base currency at 1.0 for every month that has any rate; days used is null."""
    months = monthly.select("month_start_date").distinct()
    base_rows = months.select(
        "month_start_date",
        F.lit(base).alias("currency_code"),
        F.lit(1.0).alias("rate_per_gbp"),
        F.lit(None).cast("bigint").alias("rate_days_used"),
    )
    return monthly.unionByName(base_rows)


def convert_to_base(amount: Column, rate: Column) -> Column:
    """amount / units-per-base rounded to the cent; null when the rate is missing."""
    return to_money(amount.cast("double") / rate)


def attach_monthly_rate(df: DataFrame, rates: DataFrame, currency: str, on_date: str,
                        alias: str = "_rate") -> DataFrame:
    """Left join the monthly rate of (currency, month of `on_date`).

    The rate table is bounded by months x currencies, so it is broadcast.
    """
    r = rates.select(
        F.col("month_start_date").alias("_rate_month"),
        F.col("currency_code").alias("_rate_ccy"),
        F.col("rate_per_gbp").alias(alias),
    )
    cond = (F.trunc(df[on_date], "month") == r["_rate_month"]) & (df[currency] == r["_rate_ccy"])
    return df.join(F.broadcast(r), cond, "left").drop("_rate_month", "_rate_ccy")
