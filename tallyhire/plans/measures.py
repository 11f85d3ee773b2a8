"""Named measures of the star schema and the switchable funnel metric."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhire.operators.combine import Agg

# The six funnel metrics a report can switch between, in their selector order.
FUNNEL_METRICS = ("CVs Sent", "Reached Interview", "Reached Offer", "Placed", "Did Not Progress", "Open")
# The fact_application flag summed by each metric after CVs Sent (which counts rows).
FUNNEL_FLAGS = (None, "reachedinterview", "reachedoffer", "isplaced", "isexited", "isopen")


def funnel_metric(order: int = 0, name: str = "value") -> Agg:
    """The selected funnel metric (0-5) as a re-aggregatable measure; unknown orders fall back to 0."""
    if order not in range(len(FUNNEL_METRICS)):
        order = 0
    flag = FUNNEL_FLAGS[order]
    return Agg(name, "count") if flag is None else Agg(name, "sum", flag)


def funnel_metric_name(order: int = 0) -> str:
    return FUNNEL_METRICS[order] if order in range(len(FUNNEL_METRICS)) else FUNNEL_METRICS[0]


# Measures by fact, keyed by their report names.
MEASURES = {
    "CVs Sent": ("fact_application", Agg("cvs_sent", "count")),
    "Reached Interview": ("fact_application", Agg("reached_interview", "sum", "reachedinterview")),
    "Reached Offer": ("fact_application", Agg("reached_offer", "sum", "reachedoffer")),
    "Placed": ("fact_application", Agg("placed", "sum", "isplaced")),
    "Did Not Progress": ("fact_application", Agg("did_not_progress", "sum", "isexited")),
    "Open": ("fact_application", Agg("open", "sum", "isopen")),
    "Avg Days to Interview": ("fact_application", Agg("avg_days_to_interview", "avg", "daystointerview")),
    "Avg Days to Offer": ("fact_application", Agg("avg_days_to_offer", "avg", "daystooffer")),
    "Avg Days to Placed": ("fact_application", Agg("avg_days_to_placed", "avg", "daystoplaced")),
    "Income": ("fact_fee_transaction", Agg("income", "money", "netamountgbp")),
    "Income (attributed)": ("fact_fee_transaction", Agg("income_attributed", "money", "netamountgbp")),
    "Placements": ("fact_placement", Agg("placements", "count")),
    "Fall-offs": ("fact_placement", Agg("fall_offs", "sum", "isfalloff")),
    "Booked Fee": ("fact_placement", Agg("booked_fee", "money", "bookedfeegbp")),
    "Salary GBP": ("fact_placement", Agg("salary_gbp", "money", "salarygbp")),
    "Avg Days to Fill": ("fact_placement", Agg("avg_days_to_fill", "avg", "daystofill")),
    "Target Income": ("fact_target", Agg("target_income", "money", "targetnfigbp")),
    "Avg Days in Stage": ("fact_application_line", Agg("avg_days_in_stage", "avg", "daysinpreviousstage")),
}

# Measures that go by another key than their fact's active one: the inactive role they use.
MEASURE_ROLES = {
    "Income (attributed)": "original_invoice_date",
    "Avg Days in Stage": "stage_from",
}

# Ratio measures: name -> (numerator measure, denominator measure).
RATIOS = {
    "CV to Interview %": ("Reached Interview", "CVs Sent"),
    "Interview to Offer %": ("Reached Offer", "Reached Interview"),
    "Offer to Placed %": ("Placed", "Reached Offer"),
    "Income vs Target %": ("Income", "Target Income"),
    "Fall-off Rate": ("Fall-offs", "Placements"),
    "Avg Fee %": ("Booked Fee", "Salary GBP"),
}


def ratio_column(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
