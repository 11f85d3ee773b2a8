"""Team-based row-level security.

A user sees the consultants whose current team is granted to their email in
the access list; every fact is reduced to those consultants' rows.  Both
steps are semi joins, so repeated grants can never multiply fact rows.
Other dimensions are not filtered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhire.plans.warehouse import Warehouse


def _email_filter(grants: DataFrame, email: str | Column | DataFrame) -> DataFrame:
    if isinstance(email, DataFrame):
        who = email.select(F.lower(F.col(email.columns[0])).alias("_who"))
        return grants.join(who, grants["email"] == who["_who"], "left_semi")
    e = F.lower(F.lit(email)) if isinstance(email, str) else F.lower(email)
    return grants.filter(F.col("email") == e)


def granted_teams(sec_user_team: DataFrame, email) -> DataFrame:
    """Distinct teams granted to an email (case-blind)."""
    return _email_filter(sec_user_team, email).select("team").distinct()


def visible_consultants(dim_consultant: DataFrame, sec_user_team: DataFrame, email) -> DataFrame:
    """Consultant keys whose team is granted to `email` (the Unknown member included when
    the email holds the 'Unknown' team)."""
    teams = granted_teams(sec_user_team, email)
    return dim_consultant.join(teams, dim_consultant["team"] == teams["team"], "left_semi").select(
        F.col("consultantkey").alias("_visible_key")
    )


def secure_fact(fact: DataFrame, visible: DataFrame, key: str = "consultantkey") -> DataFrame:
    return fact.join(visible, fact[key] == visible["_visible_key"], "left_semi")


# The CRM user whose access list must cover every team (the firm's head).
FIRM_HEAD_USER_ID = 1


def default_executive_email(w: Warehouse, user_id: int = FIRM_HEAD_USER_ID) -> DataFrame:
    """The email of the firm's head in the CRM, as a one-row DataFrame (no row if absent)."""
    return w.stage_users.filter(F.col("user_id") == user_id).select("email")
