"""The history of consultants' teams, kept from full deliveries of the user list.

Each version of a user holds a team and the days on which it was valid; null bounds are open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhire.functions.calendar import date_from_key
from tallyhire.functions.money import MONEY_TOTAL

HISTORY = ("user_id", "version", "team", "valid_from", "valid_to")


def first_history(users: DataFrame) -> DataFrame:
    """The history that a first delivery begins: one open version per user."""
    nothing = F.lit(None).cast("date")
    return users.select("user_id", F.lit(1).alias("version"), "team", nothing.alias("valid_from"), nothing.alias("valid_to"))


def merge_delivery(history: DataFrame, users: DataFrame, day: dt.date) -> DataFrame:
    """The history after the user list of `day`.

    A user whose team differs from that of their open version gets a new one; a new user gets a
    first one.  All others keep their versions, so a delivery applied twice changes nothing.
    """
    given = users.select(F.col("user_id").alias("_user"), F.col("team").alias("_team"))
    joined = history.join(given, history["user_id"] == given["_user"], "left")
    moved = F.col("valid_to").isNull() & F.col("_user").isNotNull() & ~F.col("team").eqNullSafe(F.col("_team"))
    version = lambda number, team, begin, end: F.struct(
        number.alias("version"), F.col(team).alias("team"), begin.alias("valid_from"), end.alias("valid_to"))
    open_end = F.lit(None).cast("date")
    kept = version(F.col("version"), "team", F.col("valid_from"), F.col("valid_to"))
    closed = version(F.col("version"), "team", F.col("valid_from"), F.lit(day - dt.timedelta(days=1)))
    added = version(F.col("version") + 1, "_team", F.lit(day), open_end)
    known = joined.select("user_id", F.inline(F.when(moved, F.array(closed, added)).otherwise(F.array(kept))))
    return known.unionByName(first_history(users.join(history, "user_id", "left_anti"))).select(*HISTORY)


def income_by_version(history: DataFrame, fees: DataFrame) -> DataFrame:
    """The history with each version's income, by the document dates that lie in it."""
    daily = fees.groupBy(F.col("consultantkey").alias("_key"), date_from_key(F.col("documentdatekey")).alias("_day")).agg(
        F.sum("netamountgbp").alias("_income"))
    inside = ((F.col("valid_from").isNull() | (F.col("_day") >= F.col("valid_from")))
              & (F.col("valid_to").isNull() | (F.col("_day") <= F.col("valid_to"))))
    return (history.join(daily, (history["user_id"] == daily["_key"]) & inside, "left")
            .groupBy(*HISTORY).agg(F.sum("_income").cast(MONEY_TOTAL).alias("income_gbp")))
