"""A tiny hand-made source set with the awkward cases the warehouse must handle.

All names, emails, ids and amounts are made up for the tests.
"""

import datetime as dt

from tallyhire.sources.raw import Sources

T = dt.datetime
D = dt.date

FX = ('{"base": "GBP", "rates": {"2025-01-02": {"EUR": 1.2, "USD": 1.25}, '
      '"2025-01-03": {"EUR": 1.22, "USD": 1.27}, "2025-02-03": {"EUR": 1.18, "USD": 1.3}}}')
FX_REPEAT = '{"base": "GBP", "rates": {"2025-01-03": {"EUR": 1.22}}}'
HOLIDAYS = ('{"england-and-wales": {"division": "england-and-wales", "events": ['
            '{"title": "New Year’s Day", "date": "2025-01-01", "notes": "", "bunting": true}]},'
            ' "scotland": {"division": "scotland", "events": ['
            '{"title": "2nd January", "date": "2025-01-02", "notes": "", "bunting": true}]}}')


def tiny_sources(spark) -> Sources:
    frames = {}
    frames["crm_status_history"] = spark.createDataFrame([
        # application (10, 100): submitted, interview, offer, placed
        (1, 10, 100, T(2025, 1, 2, 9), 0, 400, T(2025, 1, 2, 9)),
        (2, 10, 100, T(2025, 1, 9, 23), 400, 500, T(2025, 1, 10)),
        (3, 10, 100, T(2025, 1, 20, 10), 500, 600, T(2025, 1, 20, 10)),
        (4, 10, 100, T(2025, 2, 1, 10), 600, 800, T(2025, 2, 1, 10)),
        (4, 10, 100, T(2025, 2, 1, 10), 600, 800, T(2025, 2, 1, 10)),  # exact repeat
        # duplicate candidate 11 merged into 10 on vacancy 101; a tie in time broken by id
        (5, 11, 101, T(2025, 1, 5, 8), 0, 400, T(2025, 1, 5, 8)),
        (6, 11, 101, T(2025, 1, 6, 8), 400, 700, T(2025, 1, 6, 8)),
        (7, 11, 101, T(2025, 1, 6, 8), 700, 999, T(2025, 3, 1, 8)),  # unknown code, arrived late
        # vacancy 999 missing from the CRM; offer without interview
        (8, 12, 999, T(2025, 1, 7, 8), 0, 400, T(2025, 1, 7, 8)),
        (9, 12, 999, T(2025, 1, 8, 8), 400, 600, T(2025, 1, 8, 8)),
        # chain: 13 merged into 11, which is itself merged (followed one hop only)
        (10, 13, 100, T(2025, 1, 4, 8), 0, 300, T(2025, 1, 4, 8)),
    ], "candidate_joborder_status_history_id bigint, candidate_id bigint, joborder_id bigint, date timestamp_ntz,"
       " status_from bigint, status_to bigint, date_modified timestamp_ntz")
    frames["crm_candidates"] = spark.createDataFrame([
        (10, "1", T(2024, 12, 1), T(2024, 12, 1), None, None),
        (11, "0", T(2024, 12, 2), T(2024, 12, 2), 10, T(2025, 1, 1)),
        (12, None, T(2024, 12, 3), T(2024, 12, 3), None, None),
        (13, "1", T(2024, 12, 4), T(2024, 12, 4), 11, T(2025, 1, 1)),
    ], "candidate_id bigint, can_relocate string, date_created timestamp_ntz, date_modified timestamp_ntz,"
       " merged_into_id bigint, merged_at timestamp_ntz")
    frames["crm_job_orders"] = spark.createDataFrame([
        (100, 1000, 1, 1, "Analyst", "x", "£70k - £85k", "Active", "Leeds", "GB", 1, D(2025, 3, 1),
         T(2024, 12, 20), T(2024, 12, 20), "Actuarial", "Hybrid", "Leeds"),
        (101, 1001, 2, 1, "Engineer", "x", "Competitive", "Closed", "Basel", "CH", None, None,
         T(2024, 12, 21), T(2024, 12, 21), "Actuarial ", "Remote", "Nowhere"),
    ], "joborder_id bigint, company_id bigint, recruiter bigint, owner bigint, title string, type string,"
       " salary string, status string, city string, country string, openings int, start_date date,"
       " date_created timestamp_ntz, date_modified timestamp_ntz, discipline string, work_arrangement string,"
       " owning_office string")
    frames["crm_users"] = spark.createDataFrame([
        (1, "Ada", "Boss", "Ada.Boss@Example.com", "Managing Director", T(2015, 1, 1), "Leeds", None, None, None,
         T(2015, 1, 1)),
        (2, "Bo", "Seller", "bo.seller@example.com", "Consultant", T(2024, 1, 1), "Leeds", "Leeds Team 1", 1,
         None, T(2024, 1, 1)),
        (3, "Cy", "Gone", "cy.gone@example.com", "Consultant", T(2023, 1, 1), "Basel", "Basel Team 1", 7,
         T(2025, 1, 15), T(2025, 1, 15)),
    ], "user_id bigint, first_name string, last_name string, email string, title string,"
       " date_created timestamp_ntz, office string, team string, manager_user_id bigint, date_left timestamp_ntz,"
       " date_modified timestamp_ntz")
    frames["crm_companies"] = spark.createDataFrame([
        (1000, "Acme  Ltd", "Leeds", "GB", 1, T(2020, 5, 5), T(2020, 5, 5), "Banking", "Payments"),
        (1001, "Zed", "Basel", "CH", 1, T(2021, 5, 5), T(2021, 5, 5), None, None),
    ], "company_id bigint, name string, city string, country string, owner bigint, date_created timestamp_ntz,"
       " date_modified timestamp_ntz, industry string, sub_sector string")
    frames["fin_placements"] = spark.createDataFrame([
        ("PL-1", 100, 10, 2, "Leeds", "1/2/2025", "3/3/2025", "10/3/2025", "80000.00", "20.00", "EUR", "1/2/2025 10:00"),
        ("PL-2", 101, 11, 3, "Basel", "15/01/2025", "01/02/2025", None, "100000.00", None, "USD", "15/01/2025 10:00"),
        ("PL-3", 101, 11, 9, "Atlantis", "16/01/2025", None, None, "50000.00", "0.00", "GBP", "16/01/2025 10:00"),
    ], "placement_ref string, joborder_id bigint, candidate_id bigint, consultant_user_id bigint,"
       " booking_office string, date_placed string, start_date string, leave_date string, salary string,"
       " fee_pct string, currency string, modified_at string")
    frames["fin_documents"] = spark.createDataFrame([
        ("INV-1", "INV", "PL-1", "3/2/2025", "16000.00", "EUR", "3/2/2025 10:00"),
        ("INV-2", "INV", "PL-1", "20/01/2025", "100.00", "EUR", "20/01/2025 10:00"),
        ("CRN-1", "CRN", "PL-1", "10/3/2025", "8000.00", "EUR", "10/3/2025 10:00"),
        ("CRN-9", "CRN", "PL-404", "11/2/2025", "50.00", "GBP", "11/2/2025 10:00"),
        ("INV-3", "INV", "PL-2", "16/01/2025", "1000.00", "MYR", "16/01/2025 10:00"),
    ], "doc_no string, doc_type string, placement_ref string, doc_date string, net_amount string, currency string,"
       " modified_at string")
    frames["fin_targets"] = spark.createDataFrame([
        (2, "2025-01", "10000.00", "1/12/2024 00:00"), (2, "2025-02", "12000.50", "1/12/2024 00:00"),
        (3, "2025-01", "9000.00", "1/12/2024 00:00"), (42, "2025-01", "1.00", "1/12/2024 00:00"),
    ], "user_id bigint, month string, target_nfi_gbp string, modified_at string")
    frames["sec_team_access"] = spark.createDataFrame([
        ("ada.boss@example.com", "Leeds Team 1", "Executive - all teams", T(2025, 1, 1)),
        ("ADA.BOSS@example.com", "Leeds Team 1", "Executive - all teams", T(2025, 1, 1)),
        ("ada.boss@example.com", "Unknown", "Executive - all teams", T(2025, 1, 1)),
        ("bo.seller@example.com", "Leeds Team 1", "Consultant - own team", T(2025, 1, 1)),
    ], "user_email string, team string, role_description string, last_updated timestamp_ntz")
    frames["api_payloads"] = spark.createDataFrame([
        ("fx/rates_2025-01.json", FX, T(2025, 2, 1)),
        ("fx/rates_2025-01b.json", "  " + FX_REPEAT + "\n", T(2025, 2, 1)),
        ("fx/rates_2025-02.retry.json", '{"base": "GBP", "rates": {"2025-02-04"', T(2025, 3, 1)),
        ("calendar/bank_holidays.json", HOLIDAYS, T(2025, 1, 1)),
        ("calendar/bank_holidays.retry.json", "<html>503</html>", T(2025, 1, 1)),
    ], "filename string, content string, fetched_at timestamp_ntz")
    frames["ref_offices"] = spark.createDataFrame([
        ("Leeds", "Leeds", "GB", "United Kingdom", "UK & Ireland", 1, "GBP", T(2022, 9, 1)),
        ("Basel", "Basel", "CH", "Switzerland", "Europe", 2, "CHF", T(2022, 9, 1)),
        ("Amsterdam", "Amsterdam", "NL", "Netherlands", "Europe", 2, "EUR", T(2022, 9, 1)),
    ], "office_name string, city string, country_code string, country_name string, region string,"
       " region_sort_order int, currency_code string, last_updated timestamp_ntz")
    codes = [("status", c, n, None, g, o, k) for c, n, g, o, k in [
        (0, "Not Started", "Not started", 0, "Start"), (300, "Shortlisted", "Pre-funnel", 0, "Pre-funnel"),
        (400, "CV Submitted", "CV Sent", 1, "Progress"), (500, "Interview", "Interview", 2, "Progress"),
        (600, "Offer", "Offer", 3, "Progress"), (700, "Not Progressed", "Rejected", 5, "Exit"),
        (800, "Placed", "Placed", 4, "Progress")]]
    codes += [("industry", 3, "Payments", 1, "Banking", 1, None), ("discipline", 2, "Actuarial", None, None, None, None)]
    frames["ref_codes"] = spark.createDataFrame(
        [(ln, c, n, gc, gn, so, k, D(2022, 9, 1), None, T(2022, 9, 1)) for ln, c, n, gc, gn, so, k in codes],
        "list_name string, code bigint, name string, group_code bigint, group_name string, sort_order int,"
        " kind string, valid_from date, valid_to date, last_updated timestamp_ntz")
    return Sources(spark, None, frames)
