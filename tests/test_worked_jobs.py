"""Test the tenancy, cost, sales and audit jobs on small synthetic datasets with hand-calculated expected results."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from idlemast import catalog
from idlemast.schemas import EXPENSE_COLUMNS, OPERATING_EXPENSES_COLUMN
from tests.comparing import assert_rows_equal
from tests.portfolios import AS_OF, SCHEMAS, vacant_tower, write_tables

WON, LOST = "Fully Executed", "Dead Deal"


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that runs a job on the given tables, leaving all other tables empty."""

    def run_job(
        job: str, options: dict | None = None, **tables: list[dict]
    ) -> DataFrame:
        return catalog.jobs()[job](
            spark,
            write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables),
            **options or {},
        )

    return run_job


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def cents(amount: float) -> Decimal:
    return Decimal(f"{amount:.2f}")


def lease(
    site_no: str | None,
    start: str | None,
    end: str | None,
    flag: str | None = "No",
    **values: object,
) -> dict:
    return {
        "site_no": site_no,
        "commencement_date": at(start),
        "termination_date": at(end),
        "is_active": flag,
    } | values


def make_financials_row(
    site_no: str | None, expenses: float | None = None, **amounts: float
) -> dict:
    all_amounts = (
        amounts
        if expenses is None
        else {OPERATING_EXPENSES_COLUMN: expenses, **amounts}
    )
    return {
        "site_no": site_no,
        **{name: cents(amount) for name, amount in all_amounts.items()},
    }


def project(
    site_no: str, status: str, created: str | None, restored: str | None = None
) -> dict:
    return {
        "site_no": site_no,
        "decom_project_status": status,
        "created_date": created,
        "decom_date": restored,
    }


LEASE_INTERVALS = [
    *[lease("A", "2020-01-01", "2020-03-01"), lease("A", "2020-01-15", "2020-02-01")],
    *[
        lease("A", "2020-03-01", "2020-04-01 23:00"),
        lease("A", "2020-04-11", None, "Yes"),
    ],
    *[
        lease("B", "2024-01-01", "2024-09-03"),
        lease("B", "2024-09-14", "2025-01-01"),
        lease("B", "2024-09-05", None),
    ],
    *[lease("C", "2021-01-01", "2021-02-01"), lease("C", "2021-02-21", "2030-01-01")],
    *[
        lease("D", "2020-01-01", "2020-01-01 10:00"),
        lease(None, "2020-01-01", "2021-01-01"),
    ],
]


def test_vacancy_spells(run):
    expected = [
        ("A", date(2020, 4, 1), date(2020, 4, 11), 10),
        ("B", date(2024, 9, 3), None, 10),
        ("C", date(2021, 2, 1), date(2021, 2, 21), 20),
    ]
    assert_rows_equal(run("vacancy_spells", leases=LEASE_INTERVALS), expected)


def test_relet_survival(run):
    assert_rows_equal(
        run("relet_survival", leases=LEASE_INTERVALS),
        [(10, 3, 1, 2 / 3), (20, 1, 1, 0.0)],
    )


def test_monthly_occupancy_trend(run):
    starts = {
        "A": ("KS", "2024-07-01 09:00"),
        "B": ("KS", "2024-07-02"),
        "C": (None, "2024-09-01"),
        "D": ("KS", None),
    }
    sites = [
        {"site_no": name, "state": state, "date_start": at(start)}
        for name, (state, start) in starts.items()
    ]
    leases = [
        lease("A", "2020-01-01", "2024-09-01"),
        lease("A", "2024-08-01", "2024-08-02"),
    ]
    expected = [
        ("KS", date(2024, 7, 1), 1, 1, 0.0),
        ("KS", date(2024, 8, 1), 2, 1, 0.5),
        ("KS", date(2024, 9, 1), 2, 0, 1.0),
        ("(none)", date(2024, 9, 1), 1, 0, 1.0),
    ]
    assert_rows_equal(
        run("monthly_occupancy_trend", sites=sites, leases=leases), expected
    )


def test_upcoming_vacancies(run):
    leases = [
        lease("A", None, "2024-09-14", "Yes", tenant="soon"),
        lease("A", None, "2024-09-14 08:00", tenant="late"),
    ]
    leases += [
        lease("B", None, "2026-03-13 23:00", "Yes"),
        lease("C", None, "2026-03-14", "Yes"),
    ]
    leases += [
        lease("D", None, "2025-01-01", "Yes"),
        lease("D", None, None),
        lease("E", None, "2025-01-01"),
    ]
    deals = [{"site_no": "A"}, {"site_no": "A", "deal_status": LOST}]
    result = run(
        "upcoming_vacancies",
        sites=list(map(vacant_tower, "ABCDE")),
        leases=leases,
        deals=deals,
    )
    assert_rows_equal(
        result,
        [
            ("A", date(2024, 9, 14), 1, "late", 1),
            ("B", date(2026, 3, 13), 546, None, 0),
        ],
    )


def test_first_lease_cohorts(run):
    day_offsets = [-5, 0, 1, 365, 366, 1095, 1096, 4000]
    sites = [
        *[vacant_tower(f"T{days}") for days in day_offsets],
        vacant_tower("new", date_start=at("2024-09-14")),
    ]
    leases = [
        lease(f"T{days}", str(date(2016, 1, 1) + timedelta(days)), None)
        for days in day_offsets * 2
    ]
    assert_rows_equal(
        run("first_lease_cohorts", sites=sites, leases=leases),
        [(2016, "(none)", 8, 2, 2, 2, 1, 1)],
    )


def test_tenant_exit_exposure(run):
    rows = [
        (1, "A", "Dish", 100),
        (1, "Z", "Dish", 999),
        (None, "A", "Dish", 10),
        (None, "A", "Dish", 10),
    ]
    rows += [(2, "B", "Dish", 1), (3, "B", None, None)]
    leases = [
        lease(site, None, None, "Yes", lease_id=n, tenant=tenant, monthly_rent=rent)
        for n, site, tenant, rent in rows
    ]
    result = run(
        "tenant_exit_exposure", leases=[*leases, lease("A", None, None, tenant="Gone")]
    )
    assert_rows_equal(
        result,
        [("Dish", 2, 1, cents(121), cents(120)), ("(none)", 1, 0, cents(0), cents(0))],
    )


def test_deal_to_lease_match(run):
    close_dates = ["2021-01-01 18:00", "2020-01-02", "2020-01-01", "2021-01-02", None]
    deals = [
        {"site_no": "A", "carrier": "Dish", "deal_status": WON, "closed_at": at(day)}
        for day in close_dates
    ]
    leases = [
        lease("A", f"2021-01-01 {time}", None, tenant="Dish")
        for time in ("09:00", "08:00", "08:00")
    ]
    leases.append(lease("A", "2021-01-03", None, tenant="AT&T"))
    result = run(
        "deal_to_lease_match",
        deals=[*deals, deals[0] | {"deal_status": LOST}],
        leases=leases,
    )
    expected = [
        (1, 2, 0),
        (2, 2, 365),
        (3, None, None),
        (4, None, None),
        (5, None, None),
    ]
    assert_rows_equal(result.drop("site_no", "carrier"), expected)


def test_tenants_at_deal_opening(run):
    open_dates = [
        "2019-12-31",
        "2020-01-20",
        "2020-04-01",
        "2020-04-05",
        "2020-04-11",
        None,
    ]
    deals = [{"site_no": "A", "opened_at": at(day)} for day in open_dates]
    result = run("tenants_at_deal_opening", deals=deals, leases=LEASE_INTERVALS)
    assert_rows_equal(
        result.drop("site_no"),
        [(1, 0, None), (2, 2, None), (3, 0, 0), (4, 0, 4), (5, 1, None)],
    )


def test_vacancy_rate_rollup(run):
    sites = [
        vacant_tower(name, country="US", state=state)
        for name, state in zip("ABC", ["KS", "KS", None])
    ]
    sites += [
        vacant_tower("A", country="elsewhere"),
        vacant_tower("D", status_of_progress="Planned"),
    ]
    leases = [lease("A", None, None, "Yes"), lease("B", None, "2020-01-01")]
    expected = [
        (0, "(all)", "(all)", "(all)", 3, 2, 1, 2 / 3),
        (1, "US", "(all)", "(all)", 3, 2, 1, 2 / 3),
        *[
            (2, "US", "KS", "(all)", 2, 1, 0, 0.5),
            (3, "US", "KS", "(none)", 2, 1, 0, 0.5),
        ],
        *[
            (2, "US", "(none)", "(all)", 1, 1, 1, 1.0),
            (3, "US", "(none)", "(none)", 1, 1, 1, 1.0),
        ],
    ]
    assert_rows_equal(run("vacancy_rate_rollup", sites=sites, leases=leases), expected)


def test_vacancy_aging_costs(run):
    days_vacant = {"A": -45, "B": 0, "C": 364, "D": 365, "E": 1824, "F": 1825}
    leases = [
        lease(name, None, str(AS_OF - timedelta(days)))
        for name, days in days_vacant.items()
    ]
    financials = [
        make_financials_row(name, 10, monthly_site_tcf=-10) for name in "ACCDE"
    ]
    result = run(
        "vacancy_aging_costs",
        sites=list(map(vacant_tower, days_vacant)),
        leases=leases,
        financials=financials,
    )
    buckets = [
        ("future", 1, 1, 0),
        ("under_1y", 2, 1, 120),
        ("1y_to_3y", 1, 1, 120),
        ("3y_to_5y", 1, 1, 600),
    ]
    expected = [
        ("Naked", *bucket[:3], *map(cents, (10, 0, -10, bucket[3])))
        for bucket in buckets
    ]
    assert_rows_equal(result, [*expected, ("Naked", "5y_plus", 1, 0, *[cents(0)] * 4)])


def test_costliest_vacant_sites(run):
    sites = [
        *[vacant_tower(f"K{n:02}", state="KS") for n in range(12)],
        vacant_tower("N"),
        vacant_tower("unknown"),
    ]
    financials = [
        *[make_financials_row(f"K{n:02}", 5) for n in range(11)],
        make_financials_row("K11", 6, utilities_expense=1),
        make_financials_row("unknown"),
    ]
    financials.append(
        make_financials_row("N", 1, insurance_expense=3, maintenance_expense=3)
    )
    result = run("costliest_vacant_sites", sites=sites, financials=financials)
    expected = [
        ("KS", 1, "K11", 105, "utilities_expense"),
        ("(none)", 1, "N", 105, "insurance_expense"),
    ]
    assert_rows_equal(
        result.drop(OPERATING_EXPENSES_COLUMN),
        expected + [("KS", n + 2, f"K{n:02}", 105, None) for n in range(9)],
    )


def test_decommission_savings_curve(run):
    cash_flows = {
        "A": -25,
        "B": -50,
        "C": -25,
        "even": 0,
        "deal": -9,
        "need": -9,
        "near": -9,
    }
    result = run(
        "decommission_savings_curve",
        sites=list(map(vacant_tower, cash_flows)),
        financials=[
            make_financials_row(name, monthly_site_tcf=cash_flow)
            for name, cash_flow in cash_flows.items()
        ],
        deals=[{"site_no": "deal"}],
        needs=[{"site_no": "need", "tmo_need": "New Coverage"}],
        neighbors=[
            {
                "site_no": "near",
                "site_owner": "ATT",
                "neighbor_name": "Mast",
                "distance": 0.1,
            }
        ],
    )
    expected = [("B", 1, 50, 50, 0.5), ("A", 2, 25, 75, 0.75), ("C", 3, 25, 100, 1.0)]
    assert_rows_equal(result, expected)


def test_decom_conflicts(run):
    decom = [
        project("A", "Active", "TBD"),
        project("B", "Complete", "1/2/2020"),
        project("D", "Active", None),
    ]
    decom += [
        project("C", "Active", "2020-01-01"),
        project("C", "Cancelled", "2021-01-01"),
    ]
    leases = [
        lease(name, None, None, flag)
        for name, flag in zip("AACD", ["Yes", "Yes", "Yes", "yes"])
    ]
    deals = [{"site_no": "B"}, {"site_no": "D", "deal_status": WON}]
    result = run("decom_conflicts", decom=decom, leases=leases, deals=deals)
    assert_rows_equal(
        result, [("A", "Active", None, 2, 0), ("B", "Complete", at("2020-01-02"), 0, 1)]
    )


def test_decom_cycle_time(run):
    end_dates = ["1/1/2020", "1/2/2020", "1/4/2020", "1/9/2020", "12/31/2019", "soon"]
    decom = [
        project(f"T{n}", "Complete", "1/1/2020 5:00 PM", end)
        for n, end in enumerate(end_dates)
    ]
    decom += [
        project("X", "Complete", "2021-05-05"),
        project("Y", "Active", "2020-01-01", "2020-02-02"),
    ]
    assert_rows_equal(
        run("decom_cycle_time", decom=decom),
        [(2020, 6, 4, 3.0, 1, 8), (2021, 1, 0, None, None, None)],
    )


def test_removal_payback(run):
    costs = [
        ("A", None, 7),
        ("A", "2024-06-15 10:00", 1000),
        ("A", "2024-06-15 10:00", 8),
        ("A", "2024-08-01", 0),
    ]
    costs += [
        ("B", "2025-01-01", 1000.01),
        ("C", None, 5),
        ("D", "2024-08-15", 5),
        ("E", None, -5),
        (None, None, 5),
    ]
    decom_costs = [
        {"site_no": name, "restored_at": at(day), "total_cost": cents(cost)}
        for name, day, cost in costs
    ]
    financials = [
        make_financials_row(name, monthly_site_tcf=cash_flow)
        for name, cash_flow in zip("AABC", [-250, -1, -250, 3])
    ]
    expected = [
        ("A", date(2024, 6, 15), 1000, 250, 3, -250, 4),
        ("B", date(2025, 1, 1), cents(1000.01), 250, 0, cents(-1000.01), 5),
        ("C", None, 5, -3, None, None, None),
        ("D", date(2024, 8, 15), 5, None, 0, None, None),
    ]
    assert_rows_equal(
        run("removal_payback", decom_costs=decom_costs, financials=financials), expected
    )


def test_leasing_leads(run):
    result = run(
        "leasing_leads",
        sites=list(map(vacant_tower, "ABCDE")),
        needs=[
            {"site_no": name, "att_need": "Very High Need", "vzw_need": "high need"}
            for name in "ABCE"
        ],
        neighbors=[
            {
                "site_no": name,
                "site_owner": "ATT 2020",
                "neighbor_name": "M",
                "distance": 0.1,
            }
            for name in "CD"
        ],
        deals=[
            {"site_no": "E", "carrier": "AT&T"},
            {"site_no": "A", "carrier": "Dish"},
        ],
        financials=[make_financials_row("B", 1)],
    )
    expected = [
        ("att", "C", 1, 1, True, "M"),
        ("att", "B", 2, 2, True, None),
        ("att", "A", 2, 3, True, None),
    ]
    assert_rows_equal(
        result.drop(OPERATING_EXPENSES_COLUMN),
        [*expected, ("att", "D", 3, 4, False, "M")],
    )


def test_deal_win_rate_by_need(run):
    deal_rows = [
        ("A", "Sprint", WON),
        ("A", "T-Mobile", LOST),
        ("B", "Sprint", LOST),
        (None, "Sprint", LOST),
    ]
    deal_rows += [("A", "AT&T", LOST), ("A", "Dish", WON), ("A", "Sprint", None)]
    deals = [
        dict(zip(("site_no", "carrier", "deal_status"), deal)) for deal in deal_rows
    ]
    needs = [
        {"site_no": name, "tmo_need": need}
        for name, need in zip("AAB", ["High Need", "Low Need", "Low Need"])
    ]
    expected = [("tmo", "need", 2, 1, 0.5, 2.0), ("tmo", "no_need", 1, 0, 0.0, 0.0)]
    expected += [
        ("tmo", "unscored", 1, 0, 0.0, 0.0),
        ("att", "unscored", 1, 0, 0.0, None),
    ]
    assert_rows_equal(run("deal_win_rate_by_need", deals=deals, needs=needs), expected)


def test_orphan_site_keys(run):
    def make_key_rows(*site_nos: str | None) -> list[dict]:
        return [{"site_no": site_no} for site_no in site_nos]

    sites = make_key_rows("a1", "A1 ", "É")
    leases = make_key_rows("a1", "A1", "A1", None)
    result = run(
        "orphan_site_keys", sites=sites, leases=leases, needs=make_key_rows("é")
    )
    assert_rows_equal(result, [("leases", "A1", 2, "A1 "), ("needs", "é", 1, None)])


def test_repeated_key_conflicts(run):
    sites = (
        [{"site_no": "A", "latitude": float("nan")}] * 2
        + [{"site_no": None}] * 2
        + [{"site_no": "B"}]
    )
    duplicate_row = {"site_no": "B", "vzw_need": "a", "att_need": ""}
    needs = [
        {"site_no": "X"},
        duplicate_row,
        duplicate_row,
        {"site_no": "B", "vzw_need": "A"},
    ]
    expected = [
        ("sites", "A", 2, 1, 1, None),
        ("needs", "B", 3, 2, 2, "att_need,vzw_need"),
    ]
    assert_rows_equal(run("repeated_key_conflicts", sites=sites, needs=needs), expected)


def test_lease_consistency_audit(run):
    cases = [
        (
            lease(None, "2020-01-02", "2020-01-01", None, lease_id=1),
            ["no_site", "odd_flag", "ends_before_start"],
        ),
        (
            lease("A", None, "2024-09-12", "Yes", lease_id=1),
            ["active_but_ended", "repeated_id"],
        ),
        (lease("A", "2024-09-13 12:00", "2024-09-13", "Yes"), []),
        (lease("A", "2024-09-13 12:00", "2024-09-14"), ["inactive_but_running"]),
        (lease("A", "2023-03-13", None), ["stale_open_ended"]),
        (lease("A", "2023-03-13 00:01", None), []),
    ]
    result = run("lease_consistency_audit", leases=[row for row, _ in cases]).select(
        "src_order", "issue"
    )
    assert_rows_equal(
        result,
        [
            (src_order, issue)
            for src_order, (_, issues) in enumerate(cases, 1)
            for issue in issues
        ],
    )


def test_financial_reconciliation(run):
    line_items = dict.fromkeys(EXPENSE_COLUMNS, 1)
    financials = [
        make_financials_row("A", 6.01, **line_items),
        make_financials_row(None, 5.98, **line_items),
        make_financials_row("B", 9, monthly_ground_rent=1),
    ]
    financials += [
        make_financials_row(
            "C",
            4,
            net_monthly_rent=10,
            monthly_cam=1,
            monthly_site_tcf=7,
            monthly_site_tcf_incl_cam=8,
        )
    ]
    expected = [
        (2, OPERATING_EXPENSES_COLUMN, None, cents(5.98), 6, cents(-0.02)),
        (4, "monthly_site_tcf", "C", 7, 6, 1),
    ]
    assert_rows_equal(run("financial_reconciliation", financials=financials), expected)


def test_expense_outliers(run):
    amounts = [-1, 10, 11, 12, 13, 20, 50, 50.01]
    sites = [
        *[{"site_no": f"T{n}"} for n in range(8)],
        {"site_no": "tall", "structure_type": "Guyed"},
    ]
    financials = [
        make_financials_row(f"T{n}", utilities_expense=amount)
        for n, amount in enumerate(amounts)
    ]
    result = run(
        "expense_outliers",
        sites=sites,
        financials=[*financials, make_financials_row("tall", utilities_expense=900)],
    )
    assert_rows_equal(result, [("T7", "utilities_expense", None, cents(50.01), 10, 20)])


def test_inactive_leases(run):
    leases = [lease("A", None, None, flag) for flag in ("Yes", "No", "no", None)]
    assert_rows_equal(
        run("leases_by_activity", {"active": False}, leases=leases).select("src_order"),
        [(2,)],
    )


def test_spelling_impact(run):
    sites = [
        vacant_tower("A"),
        vacant_tower("B", display_on_web="yes "),
        vacant_tower("C"),
    ]
    result = run(
        "spelling_impact", sites=sites, leases=[lease(" a", None, "2030-01-01", "YES")]
    )
    assert_rows_equal(
        result.select("site_no", "change"),
        [("A", "No longer naked"), ("B", "New naked site")],
    )


NEIGHBORING_SITES = [
    ("N1", "TN", "Elm", 36.1, -86.7),
    ("N2", "TN", "Elm", 36.2, -86.8),
    ("N3", "TN", "Ash", 35.9, -84.0),
]


@pytest.mark.parametrize(
    ("towers", "expected"),
    [
        (
            [("good", "TN", "Oak", 35.1, -85.2), ("bad", "TN", "Oak", -85.2, 35.1)],
            [("bad", "swapped", 35.1, -85.2)],
        ),
        (
            [
                *NEIGHBORING_SITES,
                ("good", "TN", "Oak", 35.1, -85.2),
                ("bad", "TN", "Oak", 35.1, 85.2),
            ],
            [("bad", "unsigned", 35.1, -85.2)],
        ),
        (
            [
                *NEIGHBORING_SITES,
                ("alone", "TN", "Oak", 35.1, 85.2),
                ("far", "TN", "Elm", 40.0, -86.7),
            ],
            [("alone", "unsigned", 35.1, -85.2), ("far", "unexplained", None, None)],
        ),
        (
            [
                *NEIGHBORING_SITES,
                ("no city", "TN", None, 35.1, 85.2),
                ("no state", None, None, 85.2, 35.1),
            ],
            [
                ("no city", "unsigned", 35.1, -85.2),
                ("no state", "swapped_and_unsigned", 35.1, -85.2),
            ],
        ),
        (
            [("east", "TN", "Oak", 35.1, 85.2), ("west", "TN", "Oak", 35.1, -85.2)],
            [("east", "undecidable", None, None), ("west", "undecidable", None, None)],
        ),
        (
            [("only", "TN", "Oak", 35.1, -85.2), ("blank", "TN", "Oak", None, 1.0)],
            [("blank", "missing", None, None)],
        ),
    ],
    ids=[
        "swapped twin",
        "tied town",
        "town of one",
        "no town",
        "no majority",
        "no position",
    ],
)
def test_misplaced_towers(run, towers, expected):
    sites = [
        dict(zip(("site_no", "state", "city", "latitude", "longitude"), tower))
        for tower in towers
    ]
    assert_rows_equal(
        run("misplaced_towers", sites=sites).drop("latitude", "longitude"), expected
    )


def test_rent_roll_reconciliation(run):
    def make_lease_with_rent(
        site_no: str | None,
        rent: float | None,
        lease_id: int | None = None,
        flag: str = "Yes",
    ) -> dict:
        return lease(
            site_no,
            "2010-01-01",
            "2030-01-01",
            flag,
            lease_id=lease_id,
            monthly_rent=rent and cents(rent),
        )

    leases = [
        make_lease_with_rent("even", 100, 1),
        make_lease_with_rent("over", 999, 1),
        make_lease_with_rent("even", 50),
        make_lease_with_rent("even", 50),
        make_lease_with_rent(None, 5),
    ]
    leases += [
        make_lease_with_rent("idle", 70, 2, "No"),
        make_lease_with_rent("idle", 70, 2),
        make_lease_with_rent("over", 10),
        make_lease_with_rent("over", 10, flag="yes"),
    ]
    leases += [
        make_lease_with_rent("blank", 10),
        make_lease_with_rent("unpriced", None),
        make_lease_with_rent("unpriced", 5),
        make_lease_with_rent("unbooked", 5),
    ]
    booked_rents = {
        "even": 200.01,
        "idle": 70,
        "over": 10.02,
        "unpriced": 5,
        "stranger": 1,
    }
    financials = [
        make_financials_row("blank"),
        *[
            make_financials_row(name, gross_monthly_rent=rent)
            for name, rent in booked_rents.items()
        ],
    ]
    financials += [
        make_financials_row(name, gross_monthly_rent=10) for name in ("blank", "over")
    ]
    sites = [
        vacant_tower(name)
        for name in (
            "even",
            "even",
            "idle",
            "over",
            "blank",
            "unpriced",
            "unbooked",
            None,
        )
    ]
    expected = [
        ("even", False, 3, cents(200), cents(200.01), cents(0.01), "agrees"),
        ("idle", False, 0, cents(0), cents(70), cents(70), "rent_without_lease"),
        ("over", False, 1, cents(10), cents(10.02), cents(0.02), "overbooked"),
        ("blank", False, 1, cents(10), cents(0), cents(-10), "underbooked"),
        ("unpriced", False, 2, cents(5), cents(5), cents(0), "unpriced_lease"),
        ("unbooked", False, 1, cents(5), None, None, "no_figures"),
        ("vacant", True, 0, cents(0), None, None, "no_figures"),
    ]
    sites.append(vacant_tower("vacant"))
    assert_rows_equal(
        run(
            "rent_roll_reconciliation",
            sites=sites,
            leases=leases,
            financials=financials,
        ),
        expected,
    )


def test_export_drift_check(run):
    jan_export = date(2024, 1, 1)
    apr_export = date(2024, 4, 1)
    jul_export = date(2024, 7, 1)
    flags_by_date = {
        jan_export: ["Yes"] * 20 + ["No"] * 5,
        apr_export: ["Y"] * 13 + ["No"] * 12 + [None],
        date(2024, 5, 1): ["stray"],
    }
    past_leases = [
        lease("A", f"2020-03-{1 + index:02}", None, flag, export_date=day)
        for day, flags in flags_by_date.items()
        for index, flag in enumerate(flags)
    ]
    past_sites = [
        {"site_no": "A", "export_date": day}
        for day in (jan_export, apr_export, jul_export, date(2025, 1, 1))
    ]
    result = run(
        "export_drift_check",
        past_sites=past_sites,
        past_leases=past_leases,
        leases=[lease("A", None, None)],
    )
    assert result.count() == 4 * (6 + 5)
    expected = [
        (jan_export, "is_active", 25, 0, 2, None, None, None, None),
        (apr_export, "is_active", 26, 1, 2, 1, 1, 0.8, True),
        (jul_export, "is_active", 0, 0, 0, 0, 2, None, True),
        (AS_OF, "is_active", 1, 0, 1, 1, 0, None, True),
        (apr_export, "commencement_date", 26, 0, 1, 0, 0, 0.0, False),
    ]
    predicate = f"column_name = 'is_active' OR (column_name = 'commencement_date' AND export_date = '{apr_export}')"
    assert_rows_equal(result.filter(predicate).drop("table_name"), expected)


def test_latest_termination(run):
    leases = [
        lease("A", None, "2020-01-01"),
        lease("A", None, "2020-01-01 09:30", "Yes", tenant="first"),
    ]
    leases += [
        lease("A", None, "2020-01-01 09:30", tenant="tied"),
        lease("A", None, None),
        lease("B", None, None),
    ]
    leases += [lease("a", None, "2099-12-31"), lease(None, None, "2021-01-01")]
    result = run("latest_termination", leases=leases).select(
        "site_no", "tenant", "is_active", "termination_date"
    )
    assert_rows_equal(
        result,
        [
            ("A", "first", "Yes", at("2020-01-01 09:30")),
            ("a", None, "No", at("2099-12-31")),
        ],
    )


def test_portfolio_scope(run):
    in_scope = {
        "site_status": "Active",
        "site_category": "Tower",
        "site_class": "Owned",
        "country": "Canada",
    }
    sites = [
        vacant_tower("A", **in_scope | {"country": "USA", "display_on_web": "No"}),
        vacant_tower("A", **in_scope),
    ]
    sites += [
        vacant_tower("B", **in_scope | {"site_status": "ACTIVE"}),
        vacant_tower("C", **in_scope | {"site_class": None}),
    ]
    sites += [
        vacant_tower(name, **in_scope | {"country": "United States"}) for name in "DE"
    ]
    leases = [lease("D", None, "2024-09-03"), lease("E", None, None, "Yes")]
    expected = [("A", "Canada", "Always Naked", date(2016, 1, 1), 3178)]
    expected += [("D", "United States", "Naked", date(2024, 9, 3), 10)]
    assert_rows_equal(
        run("portfolio_scope", sites=sites, leases=leases).drop("src_order"), expected
    )


def test_vacancy_change_reasons(run):
    previous_export = {"export_date": date(2024, 5, 31)}
    notice_fields = {"othvr_date": at("2023-01-15")}
    past_sites = [
        vacant_tower(name, **previous_export)
        for name in ("let", "sold", "hidden", "freed", "same")
    ]
    sites = [vacant_tower(name) for name in ("let", "freed", "same", "bought")]
    result = run(
        "vacancy_change_reasons",
        past_sites=[
            *past_sites,
            vacant_tower("aged", **notice_fields, **previous_export),
        ],
        past_leases=[lease("freed", "2010-01-01", None, **previous_export)],
        sites=[
            *sites,
            vacant_tower("hidden", display_on_web="No"),
            vacant_tower("aged", **notice_fields),
        ],
        leases=[
            lease("let", None, None, "Yes"),
            lease("freed", "2010-01-01", "2024-07-01"),
        ],
    )
    exit_reasons = {
        "let": "active_lease",
        "sold": "not_listed",
        "hidden": "unmarketable",
    }
    entry_reasons = {
        "freed": "open_ended_lease",
        "bought": "not_listed",
        "aged": "recent_notice",
    }
    expected = [
        (name, "No longer naked", reason) for name, reason in exit_reasons.items()
    ]
    assert_rows_equal(
        result,
        expected
        + [(name, "New naked site", reason) for name, reason in entry_reasons.items()],
    )


def test_vacancy_streaks_and_roll_forward(run):
    export_dates = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    vacant_by_date = dict(zip(export_dates, ["AB", "A", "", "AC"]))
    past_sites = [
        vacant_tower(name, export_date=day)
        for day, names in vacant_by_date.items()
        for name in names
    ]
    tables = {
        "past_sites": [*past_sites, {"export_date": export_dates[2]}],
        "sites": [vacant_tower(name) for name in "BC"],
    }
    streaks = [
        ("A", 3, export_dates[0], export_dates[3], 2, 2, 0),
        ("B", 2, export_dates[0], AS_OF, 2, 1, 1),
    ]
    streaks += [("C", 2, export_dates[3], AS_OF, 1, 2, 2)]
    assert_rows_equal(run("vacancy_streaks", **tables), streaks)
    counts = [
        (0, 2, 0, 0, 2),
        (2, 0, 1, 0, 1),
        (1, 0, 1, 0, 0),
        (0, 2, 0, 1, 2),
        (2, 1, 1, 1, 2),
    ]
    expected = [
        (day, previous_day, *row)
        for day, previous_day, row in zip(
            [*export_dates, AS_OF], [None, *export_dates], counts
        )
    ]
    assert_rows_equal(run("vacancy_roll_forward", **tables), expected)


def test_lease_export_diff(run):
    previous_export = {"export_date": date(2024, 5, 31)}
    older_export = {"export_date": date(2024, 2, 29)}
    past_leases = [
        lease("A", None, None, lease_id=lease_id, **previous_export)
        for lease_id in (1, 2, 3, None)
    ]
    past_leases += [
        lease("Z", None, None, lease_id=1, **previous_export),
        lease("A", None, None, lease_id=4, **older_export),
    ]
    leases = [
        lease("A", None, None, lease_id=1),
        lease("B", None, "2024-06-01", lease_id=2),
    ]
    leases += [lease("C", None, None, lease_id=4)]
    expected = [(2, "changed", "site_no,termination_date", "B", None, at("2024-06-01"))]
    expected += [
        (3, "removed", None, "A", None, None),
        (4, "added", None, "C", None, None),
    ]
    assert_rows_equal(
        run("lease_export_diff", past_leases=past_leases, leases=leases), expected
    )


def test_late_reported_terminations(run):
    snapshot_rows = [
        (1, 1, None),
        (1, 2, None),
        (1, 4, None),
        (1, 5, "2024-02-01"),
        (2, 1, None),
        (3, 4, "2024-03-01"),
    ]
    snapshot_rows += [(3, 4, None), (None, 4, None)]
    past_leases = [
        lease("old", None, end, lease_id=n, export_date=date(2024, month, 1))
        for n, month, end in snapshot_rows
    ]
    leases = [
        lease("A", None, "2024-02-01 17:00", lease_id=lease_id)
        for lease_id in (1, 2, 3, None)
    ]
    result = run("late_reported_terminations", past_leases=past_leases, leases=leases)
    assert_rows_equal(result, [(1, "A", date(2024, 2, 1), 2, date(2024, 4, 1), 60)])


def test_proximity_result_audit(run):
    coordinates = {"latitude": 38.0, "longitude": -98.0}
    names_by_owner = {"ATT 2023": "Mast", "Verizon": "Silo"}
    structures = [
        {"site_owner": owner, "neighbor_name": name, **coordinates}
        for owner, name in names_by_owner.items()
    ]
    neighbor_rows = [
        ("A", "ATT", "MAST"),
        ("A", "T-Mobile 2019", "Steeple"),
        ("B", "ATT", "Mast"),
        ("B", "Verizon", "Silo"),
    ]
    neighbors = [
        dict(zip(("site_no", "site_owner", "neighbor_name"), row), distance=0.1)
        for row in neighbor_rows
    ]
    sites = [vacant_tower(name, **coordinates) for name in "ABC"]
    expected = [
        ("A", "att", "different", "MAST", "Mast"),
        ("A", "tmo", "gone", "Steeple", None),
    ]
    expected += [("A", "vzw", "missing", None, "Silo")]
    expected += [
        ("C", "att", "not_searched", None, "Mast"),
        ("C", "vzw", "not_searched", None, "Silo"),
    ]
    assert_rows_equal(
        run(
            "proximity_result_audit",
            sites=sites,
            structures=structures,
            neighbors=neighbors,
        ),
        expected,
    )


def test_cluster_hidden_tenants(run):
    parents = {
        "z": "H",
        "y": "H",
        "a": "z",
        "quiet": "G",
        "loop": "pool",
        "pool": "loop",
    }
    sites = [
        *map(vacant_tower, "HG"),
        *[
            vacant_tower(name, site_cluster_name=parent)
            for name, parent in parents.items()
        ],
    ]
    leases = [
        *[lease(name, None, None, "Yes") for name in ("z", "z", "a", "loop")],
        lease("quiet", None, None, "yes"),
    ]
    assert_rows_equal(
        run("cluster_hidden_tenants", sites=sites, leases=leases), [("H", 3, 2, "z")]
    )


def test_vacancy_hotspots(run):
    coordinates = {
        "A": (0.01, 0.01),
        "let": (0.02, 0.02),
        "west": (-0.01, -0.01),
        "far": (0.07, 0.01),
        "lost": (91.0, 0.0),
    }
    sites = [
        vacant_tower(name, latitude=lat, longitude=lon)
        for name, (lat, lon) in coordinates.items()
    ]
    expected = [
        (0, 0, 2, 1, 3, 2, 2 / 3),
        (-1, 11519, 1, 1, 3, 2, 2 / 3),
        (2, 0, 1, 1, 1, 1, 1.0),
    ]
    assert_rows_equal(
        run("vacancy_hotspots", sites=sites, leases=[lease("let", None, None, "Yes")]),
        expected,
    )
