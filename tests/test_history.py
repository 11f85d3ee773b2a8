"""Team histories from made-up user lists."""

import datetime as dt

from tallyhire.plans import history

D = dt.date


def test_versions_follow_changes_only(spark):
    users = lambda *rows: spark.createDataFrame(list(rows), "user_id bigint, team string")
    kept = history.first_history(users((1, "North"), (2, None), (3, "East")))
    for day, rows in ((D(2025, 1, 1), users((1, "South"), (2, None), (4, "West"))), (D(2025, 1, 1), users((1, "South"), (2, None), (4, "West"))),
                      (D(2026, 1, 1), users((1, "South"), (2, "North"), (3, "East"), (4, None)))):
        kept = history.merge_delivery(kept, rows, day)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([
        (1, 1, "North", None, D(2024, 12, 31)), (1, 2, "South", D(2025, 1, 1), None),
        (2, 1, None, None, D(2025, 12, 31)), (2, 2, "North", D(2026, 1, 1), None),
        (3, 1, "East", None, None), (4, 1, "West", None, D(2025, 12, 31)), (4, 2, None, D(2026, 1, 1), None)], key=str)
    fees = spark.createDataFrame([(1, 20241231, 5), (1, 20250101, 7), (1, 20250101, 1), (9, 20250101, 3)],
                                 "consultantkey bigint, documentdatekey int, netamountgbp int")
    income = {(r.user_id, r.version): r.income_gbp for r in history.income_by_version(kept, fees).collect()}
    assert (income[1, 1], income[1, 2], income[3, 1], len(income)) == (5, 8, None, 7)
