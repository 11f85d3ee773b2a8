"""tallyhire: a Spark-native recruitment-agency warehouse.

Raw CRM, finance and reference exports are landed as bronze tables, typed into
staged (silver) tables, shaped into a star schema (dimensions with an Unknown
member, transaction facts, an accumulating application snapshot and a coarse
target fact), gated by data-quality checks and published as Parquet.  Report
queries read the star schema with drill-across, row-level security and
hierarchy roll-ups.  Every step is a lazy DataFrame plan; only sinks and the
quality gate run Spark actions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
