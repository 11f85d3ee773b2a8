"""General star queries: any measures of any facts by any dimension attributes.

Attributes are named 'dimension.column' (for example 'date.fiscal_year',
'consultant.team').  Each fact is filtered through its own relationships
(slicers on a dimension the fact is not related to do not touch it),
optionally reduced by row-level security, aggregated by key and then by the
related labels, and the facts are aligned on the labels without joining them
to each other.  A fact unrelated to some grouping attribute (targets by
industry, say) repeats its value on every row of the related labels; where no fact is
related to all attributes, the labels come from the dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhire.operators.combine import Agg, finish
from tallyhire.plans.measures import MEASURE_ROLES, MEASURES, RATIOS, ratio_column
from tallyhire.plans.security import secure_fact, visible_consultants
from tallyhire.plans.warehouse import Warehouse

# dimension -> (table, key column)
DIMENSIONS = {
    "date": ("dim_date", "datekey"),
    "consultant": ("dim_consultant", "consultantkey"),
    "office": ("dim_office", "officekey"),
    "vacancy": ("dim_vacancy", "vacancykey"),
    "client": ("dim_client", "clientkey"),
    "industry": ("dim_industry", "industrykey"),
    "discipline": ("dim_discipline", "disciplinekey"),
    "stage": ("dim_stage", "stagekey"),
}

_VACANCY_SIDE = {"vacancy": "vacancykey", "client": "clientkey", "industry": "industrykey",
                 "discipline": "disciplinekey", "consultant": "consultantkey", "office": "officekey"}

# Active relationships: fact -> {dimension: fact key column}.
RELATIONSHIPS = {
    "fact_application": {"date": "submitteddatekey", **_VACANCY_SIDE, "stage": "currentstagekey"},
    "fact_application_line": {"date": "eventdatekey", **_VACANCY_SIDE, "stage": "statustokey"},
    "fact_placement": {"date": "placeddatekey", **_VACANCY_SIDE},
    "fact_fee_transaction": {"date": "documentdatekey", **_VACANCY_SIDE},
    "fact_target": {"date": "datekey", "consultant": "consultantkey", "office": "officekey"},
}

# Inactive relationships a measure may switch to: fact -> {role name: (dimension, fact key column)}.
INACTIVE_ROLES = {
    "fact_application_line": {"stage_from": ("stage", "statusfromkey")},
    "fact_fee_transaction": {"original_invoice_date": ("date", "originalinvoicedatekey")},
}


def _split(attr: str) -> tuple[str, str]:
    dim, col = attr.split(".", 1)
    if dim not in DIMENSIONS:
        raise ValueError(f"unknown dimension in {attr!r}")
    return dim, col


def _label(attr: str) -> str:
    return attr.replace(".", "__")


def _filter_values(col, spec):
    if isinstance(spec, tuple) and len(spec) == 3 and spec[0] == "between":
        return col.between(spec[1], spec[2])
    return col.isin(*list(spec))


def filtered_fact(w: Warehouse, fact_name: str, filters: Mapping[str, object],
                  email: str | None = None, role: str | None = None) -> DataFrame:
    """A fact reduced by slicer filters on its related dimensions (semi joins) and,
    with an email, by row-level security.  Filters on unrelated dimensions are ignored."""
    rel = dict(RELATIONSHIPS[fact_name])
    if role is not None:
        dim, key = INACTIVE_ROLES[fact_name][role]
        rel[dim] = key
    fact = getattr(w, fact_name)
    if email is not None:
        fact = secure_fact(fact, visible_consultants(w.dim_consultant, w.sec_user_team, email))
    for attr, spec in filters.items():
        dim, col = _split(attr)
        if dim not in rel:
            continue
        table, key = DIMENSIONS[dim]
        keys = getattr(w, table).filter(_filter_values(F.col(col), spec)).select(F.col(key).alias("_fk"))
        fact = fact.join(keys, fact[rel[dim]] == keys["_fk"], "left_semi")
    return fact


def members_with_data(w: Warehouse, attrs: Sequence[str], measure: str = "CVs Sent",
                      filters: Mapping[str, object] | None = None, minimum: float = 0) -> DataFrame:
    """Members of some attributes whose measure exceeds `minimum` (a filter on a measure),
    as slicers list only members with data."""
    out = star_measures(w, [measure], attrs, filters)
    return out.filter(F.col(_measure_column(measure)) > minimum)


def _measure_column(measure: str) -> str:
    """Output column of a measure: 'Income vs Target %' -> 'income_vs_target_pct'."""
    plain = measure.lower().replace("(", "").replace(")", "")
    return plain.replace("%", "pct").replace("-", "_").replace(" ", "_")


def _label_members(w: Warehouse, by: Sequence[str], filters: Mapping[str, object]) -> DataFrame:
    """All combinations of the labels that the filters leave in each attribute's dimension."""
    out = None
    for dim in dict.fromkeys(_split(a)[0] for a in by):
        members = getattr(w, DIMENSIONS[dim][0])
        for attr, spec in filters.items():
            if _split(attr)[0] == dim:
                members = members.where(_filter_values(F.col(_split(attr)[1]), spec))
        own = members.select(*[F.col(_split(a)[1]).alias(_label(a)) for a in by if _split(a)[0] == dim]).distinct()
        out = own if out is None else out.crossJoin(own)
    return out


def star_measures(w: Warehouse, measures: Sequence[str], by: Sequence[str] = (),
                  filters: Mapping[str, object] | None = None, email: str | None = None,
                  roles: Mapping[str, str] | None = None) -> DataFrame:
    """Evaluate named measures (base or ratio) grouped by dimension attributes.

    filters: {'dimension.column': [values]} or {'dimension.column': ('between', lo, hi)}.
    roles: {fact: inactive role} switches that fact to an inactive relationship; measures
    with a role of their own keep it.
    email: apply team-based row-level security for that user.
    """
    filters = dict(filters or {})
    roles = dict(roles or {})
    base: list[str] = []
    for m in measures:
        for name in (RATIOS[m] if m in RATIOS else (m,)):
            if name not in MEASURES:
                raise ValueError(f"unknown measure {name!r}")
            if name not in base:
                base.append(name)
    by_fact: dict[tuple[str, str | None], list[Agg]] = {}
    for name in base:
        fact, agg = MEASURES[name]
        by_fact.setdefault((fact, MEASURE_ROLES.get(name, roles.get(fact))), []).append(agg)

    labels = [_label(a) for a in by]
    visible = None
    if email is not None:
        visible = visible_consultants(w.dim_consultant, w.sec_user_team, email)

    parts: list[tuple[DataFrame, list[Agg], list[str]]] = []
    for (fact_name, role), aggs in by_fact.items():
        rel = dict(RELATIONSHIPS[fact_name])
        if role is not None:
            dim, key = INACTIVE_ROLES[fact_name][role]
            rel[dim] = key
        fact = filtered_fact(w, fact_name, filters, role=role)
        if visible is not None:
            fact = secure_fact(fact, visible)
        related = [a for a in by if _split(a)[0] in rel]
        dims_needed = sorted({_split(a)[0] for a in related})
        key_cols = [F.col(rel[d]).alias(f"_k_{d}") for d in dims_needed]
        partial = fact.groupBy(*key_cols).agg(*[c for a in aggs for c in a.partial()])
        for d in dims_needed:
            table, key = DIMENSIONS[d]
            cols = [F.col(_split(a)[1]).alias(_label(a)) for a in related if _split(a)[0] == d]
            dim_df = getattr(w, table).select(F.col(key).alias(f"_dk_{d}"), *cols)
            partial = partial.join(dim_df, partial[f"_k_{d}"] == dim_df[f"_dk_{d}"], "left")
        rel_labels = [_label(a) for a in related]
        grouped = partial.groupBy(*rel_labels).agg(*[c for a in aggs for c in a.merge()])
        parts.append((grouped, aggs, rel_labels))

    only_members = all(len(r) != len(labels) for _, _, r in parts)
    if only_members:
        parts.append((_label_members(w, by, filters), [], labels))
    union = None
    for df, _, rel_labels in parts:
        df = df.withColumn("_complete", F.lit(len(rel_labels) == len(labels)))
        union = df if union is None else union.unionByName(df, allowMissingColumns=True)
    all_aggs = [a for _, aggs, _ in parts for a in aggs]
    # Facts unrelated to some grouping label repeat their value on every row that
    # shares their related labels; the result is bounded by the report's rows.
    for _, aggs, rel_labels in parts:
        if len(rel_labels) == len(labels):
            continue
        window = Window.partitionBy(*rel_labels) if rel_labels else Window.partitionBy()
        for a in aggs:
            for c in ([f"{a.name}__s", f"{a.name}__n"] if a.kind == "avg" else [a.name]):
                union = union.withColumn(c, F.max(F.col(c)).over(window))
    if any(len(r) != len(labels) for _, _, r in parts):
        union = union.filter(F.col("_complete"))
        # A repeated value must not be summed once per contributing fact row.
        merged = union.groupBy(*labels).agg(*[
            c for a in all_aggs for c in (
                [F.max(f"{a.name}__s").alias(f"{a.name}__s"), F.max(f"{a.name}__n").alias(f"{a.name}__n")]
                if a.kind == "avg" else [F.max(a.name).alias(a.name)])])
    else:
        merged = union.groupBy(*labels).agg(*[c for a in all_aggs for c in a.merge()])
    if only_members:  # leave out members without any value
        values = [F.col(f"{a.name}__n" if a.kind == "avg" else a.name) for a in all_aggs]
        merged = merged.where(F.greatest(*[v.isNotNull() for v in values], F.lit(False)))
    out = finish(merged, labels, all_aggs)
    short = [_split(a)[1] for a in by]
    names = [c if short.count(c) == 1 else _label(a) for c, a in zip(short, by)]
    cols = [F.col(lab).alias(name) for lab, name in zip(labels, names)]
    for m in measures:
        if m in RATIOS:
            num, den = RATIOS[m]
            cols.append(ratio_column(MEASURES[num][1].name, MEASURES[den][1].name).alias(_measure_column(m)))
        else:
            cols.append(F.col(MEASURES[m][1].name).alias(_measure_column(m)))
    return out.select(*cols)


def star_query(spark: SparkSession, source_dir: str,
               measures: Sequence[str] = ("CVs Sent", "Placements", "Income", "Target Income",
                                          "Income vs Target %"),
               by: Sequence[str] = ("consultant.team", "date.fiscal_year"),
               filters: Mapping[str, object] | None = None, email: str | None = None,
               roles: Mapping[str, str] | None = None) -> DataFrame:
    """General star query over a source folder (defaults: a team-by-fiscal-year scorecard)."""
    return star_measures(Warehouse.open(spark, source_dir), measures, by, filters, email, roles)


# Drill paths of the model, top level first.
HIERARCHIES = {
    "fiscal": ("date.fiscal_year", "date.fiscal_quarter", "date.fiscal_period"),
    "calendar": ("date.calendar_year", "date.calendar_quarter_number", "date.month_number", "date.date"),
    "team": ("consultant.consultant_office", "consultant.team", "consultant.consultant_name"),
    "geography": ("office.region", "office.office_name", "office.city"),
    "industry": ("industry.industry", "industry.sub_sector"),
    "client": ("client.client_industry", "client.client_sub_sector", "client.client_name"),
}


def drill(w: Warehouse, measures: Sequence[str], hierarchy: str, depth: int, totals: bool = False,
          filters: Mapping[str, object] | None = None, email: str | None = None) -> DataFrame:
    """Measures at `depth` levels of a hierarchy; with totals, every level above it and the
    grand total as well (a `level` column tells them apart).  Ratios are recomputed per level."""
    levels = list(HIERARCHIES[hierarchy][:depth])
    if not totals:
        return star_measures(w, measures, levels, filters, email)
    out = None
    for d in range(depth, -1, -1):
        part = star_measures(w, measures, levels[:d], filters, email)
        for attr in levels[d:]:
            part = part.withColumn(_split(attr)[1], F.lit(None).cast("string"))
        part = part.withColumn("level", F.lit(d))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select("level", *[_split(a)[1] for a in levels], *[_measure_column(m) for m in measures])
