"""A synthetic portfolio with one tower per business rule, small enough to calculate the expected report by hand."""

from datetime import datetime
from decimal import Decimal

from tests.portfolios import vacant_tower


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "sites": [
        vacant_tower(
            "T01",
            date_start=datetime(2015, 6, 1),
            site_name=' Oak, "Hill"\r\nCañada\\ ',
            latitude=-98.0,
        ),
        vacant_tower(
            "T02",
            date_start=datetime(2012, 1, 10),
            status_of_progress=None,
            site_name="",
        ),
        vacant_tower("T03"),
        vacant_tower("T04"),
        vacant_tower("T05"),
        vacant_tower("T06", date_start=datetime(2024, 1, 1)),
        vacant_tower("T07", date_start=datetime(2024, 1, 1)),
        vacant_tower("T08", display_on_web=None),
        vacant_tower("T09", othvr_date=datetime(2023, 3, 13, 0, 0, 1)),
        vacant_tower("T10", othvr_date=datetime(2023, 3, 13)),
        vacant_tower("T11", status_of_progress="Planned"),
        vacant_tower("T12", site_cluster_name="T01"),
        vacant_tower("T13", date_start=None, othvr_date=datetime(2020, 5, 5)),
        vacant_tower("T14", date_start=None),
        vacant_tower("T15"),
        vacant_tower("T16"),
        vacant_tower("T16", display_on_web="No"),
        vacant_tower(None),
    ],
    "leases": _rows(
        "site_no is_active commencement_date termination_date",
        ("T02", "No", datetime(2012, 2, 1), datetime(2018, 3, 31)),
        ("T02", "No", datetime(2014, 2, 1), datetime(2022, 12, 31)),
        ("T03", "Yes", datetime(2017, 1, 1), None),
        ("T04", "No", datetime(2024, 6, 1), None),
        ("T05", "No", datetime(2019, 1, 1), None),
        ("T06", "No", datetime(2024, 2, 1), datetime(2024, 5, 1)),
        ("T15", "No", datetime(2017, 1, 1), datetime(2024, 10, 28)),
        (None, "Yes", datetime(2017, 1, 1), None),
    ),
    "deals": _rows(
        "site_no deal_status carrier",
        ("T01", "Application", "Sprint"),
        ("T01", None, "AT&T"),
        ("T01", "Dead Deal", "Dish"),
        ("T01", "Fully Executed", "Verizon Wireless"),
        ("T02", "Application", "Regional Co"),
        ("T07", "Application", None),
        ("T10", "Application", "Other"),
    ),
    "needs": _rows(
        "site_no att_need tmo_need vzw_need",
        ("T01", "Very High Need", "New Coverage / High Need", "Low Need"),
        ("T01", "High Need", "High Need", "High Need"),
        ("T02", "high need", None, "New Coverage"),
    ),
    "decom": _rows(
        "site_no created_date decom_project_status",
        ("T02", "12/1/2022", "Cancelled"),
        ("T02", "2023-02-01 09:30:00", "Active"),
        ("T02", None, "Draft"),
        ("T10", "TBD", "Draft"),
    ),
    "financials": _rows(
        "site_no monthly_site_tcf",
        ("T01", Decimal("-450.25")),
        ("T01", Decimal("-999.00")),
        ("T15", Decimal("120.00")),
    ),
    "neighbors": _rows(
        "site_no site_owner neighbor_name distance",
        ("T01", "Verizon 2016", "V-far", 0.40),
        ("T01", "Verizon 2023", "V-near", 0.10),
        ("T01", "ATT 2020", "A-z-first", 0.20),
        ("T01", "ATT", "A-a-second", 0.20),
        ("T02", "T-Mobile 2021", "M-outside", 0.90),
        ("T02", "AT&T 2020", "wrong-spelling", 0.05),
    ),
}
