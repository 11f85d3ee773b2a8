"""Table builds, measures, star queries, reports, quality checks and analyses."""
