"""Shortlists and positions against plain Python."""

from collections import defaultdict

from pyspark.sql import functions as F

from tallyhire.operators.positions import number_in_order
from tallyhire.plans import shortlist
from tallyhire.plans.warehouse import Warehouse


def test_positions_continue_over_ranges(spark):
    rows = [(g, (i * 7919) % 1009) for g, n in (("a", 1000), ("b", 3), ("c", 1)) for i in range(n)]
    got = number_in_order(spark.createDataFrame(rows, "g string, x int").repartition(5), ["g"], [F.desc("x")]).collect()
    expected = {(g, x, i) for k in "abc" for i, (g, x) in enumerate(sorted((r for r in rows if r[0] == k), reverse=True), 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)
    assert number_in_order(spark.createDataFrame([], "g string, x int"), ["g"], [F.asc("x")]).count() == 0


def expected_shortlist(vacancies, applications, n):
    placed = {a["candidate_id"] for a in applications if a["isplaced"]}
    applied, interviews = defaultdict(set), defaultdict(list)
    for a in applications:
        applied[a["vacancykey"]].add(a["candidate_id"])
        if a["reachedinterview"] and a["candidate_id"] not in placed:
            interviews[a["disciplinekey"]].append(a)
    rows = set()
    for v in vacancies:
        best = {}
        for a in interviews[v["disciplinekey"]]:
            if a["candidate_id"] not in applied[v["vacancykey"]] and (a["can_relocate"] or a["officekey"] == v["officekey"]):
                offer, last = best.get(a["candidate_id"], (0, 0))
                best[a["candidate_id"]] = max(offer, a["reachedoffer"]), max(last, a["interviewdatekey"])
        order = sorted(best, key=lambda c: (-best[c][0], -best[c][1], c))[:n]
        rows |= {(v["vacancykey"], i, c, best[c][0] == 1, best[c][1]) for i, c in enumerate(order, 1)}
    return rows


def _keys(rows):
    return {(*r[:4], int(f"{r[4]:%Y%m%d}")) for r in rows}


def test_shortlist_equals_brute_force(spark, sf001):
    w = Warehouse.open(spark, sf001)
    names = "candidate_id vacancykey disciplinekey officekey isplaced reachedinterview reachedoffer interviewdatekey can_relocate".split()
    applications = [r.asDict() for r in w.fact_application.select(*names).collect()]
    active = {r.vacancykey for r in w.dim_vacancy.where("job_status = 'Active'").collect()}
    vacancies = [r.asDict() for r in w.vacancy_keys.drop("_job_id").collect() if r.vacancykey in active and r.disciplinekey != -1]
    got = shortlist.shortlist_for_open_vacancies(spark, sf001).collect()
    assert got and _keys(got) == expected_shortlist(vacancies, applications, 10) and len(got) == len(_keys(got))


def test_vacancy_whose_best_candidates_have_all_applied(spark, monkeypatch):
    monkeypatch.setattr(shortlist, "STEP", 7)
    # made-up applications: 40 interviewed for vacancy 1, of whom the best 30 also applied for vacancy 2
    app = lambda c, v, seen: (c, v, 5, -1, 0, seen, int(c < 5), 20250100 + c % 28 + 1 if seen else None, c % 3 == 0 or None)
    rows = [app(c, 1, 1) for c in range(40)]
    best = sorted(range(40), key=lambda c: (-(c < 5), -(c % 28), c))[:30]
    rows += [app(c, 2, 0) for c in best]
    applications = spark.createDataFrame(rows, "candidate_id long, vacancykey long, disciplinekey long, officekey int, isplaced int, "
                                         "reachedinterview int, reachedoffer int, interviewdatekey int, can_relocate boolean")
    vacancies = spark.createDataFrame([(2, 5, -1), (3, 5, 4), (4, 6, -1)], "vacancykey long, disciplinekey long, officekey int")
    got = shortlist.shortlist(vacancies, applications, shortlist.candidate_pools(applications), 8).collect()
    expected = expected_shortlist([r.asDict() for r in vacancies.collect()], [r.asDict() for r in applications.collect()], 8)
    assert _keys(got) == expected and {r.vacancykey for r in got} == {2, 3}
