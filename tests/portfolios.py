"""Synthetic portfolio data for tests. All names, locations and figures are fictitious."""

import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from idlemast.schemas import (
    EXPENSE_COLUMNS,
    FINANCIAL_COLUMNS,
    NEED_COLUMNS,
    OPERATING_EXPENSES_COLUMN,
)

AS_OF = date(2024, 9, 13)

_SITE_STATE_COLUMNS = (
    "site_no status_of_progress site_cluster_name date_start othvr_date display_on_web"
)
_LEASE_TERM_COLUMNS = "is_active commencement_date termination_date"
_COLUMNS = {
    "sites": f"src_order {_SITE_STATE_COLUMNS} site_name latitude longitude acquisition_name site_status site_category "
    "site_class country state city structure_type height_feet legal fiber project_type",
    "leases": f"src_order lease_id site_no tenant {_LEASE_TERM_COLUMNS} monthly_rent renews_lease_id",
    "deals": "src_order deal_id site_no deal_status carrier deal_type opened_at closed_at proposed_rent notes",
    "needs": f"src_order site_no {' '.join(NEED_COLUMNS)}",
    "decom": "src_order site_no created_date decom_status decom_project_status decom_date",
    "decom_costs": "src_order site_no restored_at total_cost",
    "financials": f"src_order site_no {' '.join(FINANCIAL_COLUMNS)}",
    "neighbors": "src_order site_no neighbor_no site_owner neighbor_name distance",
    "structures": "src_order neighbor_no site_owner neighbor_name latitude longitude",
    "past_sites": f"src_order export_date {_SITE_STATE_COLUMNS}",
    "past_leases": f"src_order export_date lease_id site_no {_LEASE_TERM_COLUMNS}",
    "lease_updates": f"update_id lease_id op changed_at received_at site_no tenant {_LEASE_TERM_COLUMNS} monthly_rent",
    "export_files": "file_id folder account file_name modified_at file_bytes",
}
_COLUMNS_BY_TYPE = {
    pa.int64(): "src_order lease_id renews_lease_id deal_id update_id file_id",
    pa.float64(): "latitude longitude height_feet distance site_monthly_percentage_rev_share",
    pa.timestamp(
        "us"
    ): "date_start othvr_date commencement_date termination_date opened_at closed_at changed_at "
    "received_at modified_at restored_at",
    pa.decimal128(
        18, 2
    ): f"monthly_rent proposed_rent total_cost {' '.join(FINANCIAL_COLUMNS[1:])}",
    pa.date32(): "export_date",
    pa.binary(): "file_bytes",
}


def _get_column_type(column: str) -> pa.DataType:
    return next(
        (
            data_type
            for data_type, columns in _COLUMNS_BY_TYPE.items()
            if column in columns.split()
        ),
        pa.string(),
    )


SCHEMAS = {
    table: pa.schema([(name, _get_column_type(name)) for name in names.split()])
    for table, names in _COLUMNS.items()
}


def to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to the named table's schema. Missing values are null; ``src_order`` defaults to the row number."""
    return pa.Table.from_pylist(
        [{"src_order": row_number, **row} for row_number, row in enumerate(rows, 1)],
        SCHEMAS[table],
    )


def write_tables(directory: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), directory / f"{table}.parquet")
    return str(directory)


def append_part_file(directory: Path, table: str, rows: Sequence[dict]) -> None:
    """Atomically add a part file to a table directory, as a feed would, so readers never see a partial write."""
    table_dir = directory / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def vacant_tower(site_no: str, **values: object) -> dict:
    """Build a ``sites`` row that is reported as vacant unless ``values`` or a lease changes its status."""
    defaults = {
        "status_of_progress": "Built",
        "date_start": datetime(2016, 1, 1),
        "display_on_web": "Yes",
    }
    return {"site_no": site_no, "site_cluster_name": site_no, **defaults, **values}


def generate_edge_case_portfolio(seed: int) -> dict[str, list[dict]]:
    """Generate all tables from small pools of edge-case values, so duplicate keys and ties are common."""
    generator = _EdgeCaseGenerator(seed)
    sites = [
        generator.site(site_no)
        for site_no in generator.towers
        + generator.choices(generator.towers, k=70)
        + [None] * 3
    ]
    leases = [generator.lease() for _ in range(700)]
    updates = [generator.update(update_id) for update_id in range(500)]
    tables = {
        "sites": sites + sites[:8],
        "leases": leases,
        "deals": [generator.deal() for _ in range(600)],
        "needs": [generator.need() for _ in range(200)],
        "decom": [generator.project() for _ in range(300)],
        "financials": [generator.figures() for _ in range(500)],
        "neighbors": [generator.neighbor() for _ in range(350)],
        "structures": [generator.listing() | generator.position() for _ in range(300)],
        "past_sites": generator.archive(
            sites,
            generator.site,
            [(2023, 8, 31), (2023, 11, 30), (2024, 2, 29), (2024, 5, 31)],
        ),
        "past_leases": generator.archive(
            leases,
            generator.lease,
            [(2023, 8, 31), (2024, 2, 29), (2024, 5, 31), (2024, 7, 1)],
        ),
    }
    numbered_tables = {
        table: generator.numbered(rows) for table, rows in tables.items()
    }
    updates_with_duplicates = updates + generator.sample(updates, 60)
    export_files = [generator.download(file_id) for file_id in range(150)]
    decom_costs = generator.numbered([generator.removal() for _ in range(300)])
    return {
        **numbered_tables,
        "lease_updates": updates_with_duplicates,
        "export_files": export_files,
        "decom_costs": decom_costs,
    }


class _EdgeCaseGenerator(random.Random):
    """Generates random rows with boundary values for the business rules."""

    DAYS = [
        *[
            (2013, 12, 31),
            (2014, 1, 1),
            (2016, 3, 1),
            (2019, 9, 15),
            (2021, 3, 14),
            (2021, 9, 13),
            (2021, 9, 14),
        ],
        *[
            (2022, 2, 28),
            (2022, 11, 30),
            (2023, 3, 13),
            (2023, 6, 13),
            (2023, 9, 14),
            (2024, 5, 31),
            (2024, 9, 13),
        ],
        *[(2024, 9, 14), (2026, 3, 13), (2026, 3, 14), (2099, 12, 31)],
    ]
    CARRIERS = [
        *["AT&T", "AT&T", "T-Mobile", "Sprint", "Verizon Wireless", "Dish", "Other"],
        *["verizon", "(none)", "", None],
    ]
    OWNERS = [
        "ATT",
        "ATT 2020",
        "T-Mobile 2023",
        "Verizon 2016",
        "Verizon",
        "AT&T",
        " ATT",
        "Verizon\xa021",
        "",
        None,
    ]
    NAMES = [
        "Oak Hill",
        "oak hill ",
        "Oak Hil",
        "Oak Hill East",
        "OAK MÍLL",
        "Rivière",
        'a,"b"\r\nc',
        " ",
        "",
        None,
    ]
    NEEDS = [
        *["High Need", "Very High Need", "New Coverage", "Low Need", "Low Need"],
        *["high need", "High\xa0Need", "", None],
    ]
    DATE_TEXTS = [
        *[
            "2023-02-01",
            "2/1/2023",
            " 02/01/2023 ",
            "2023-02-01T09:30:00",
            "2/1/2023 9:30",
            "2/1/2023 12:05 AM",
        ],
        *[
            "12/1/2022 12:05:09 PM",
            "3/14/2021 2:30 AM",
            "7/4/2023 1:05 PM",
            "2024-02-29 23:59:59",
            "2/30/2023",
        ],
        *["4/5/22", "2023-2-1", "TBD", "N/A", " ", "", None],
    ]
    FILE_STEMS = [
        *[
            "Site_a.n_20240913",
            "Site_ann_20240906",
            "Tenant_a.n_20240906",
            "Tenant_ann_20240913",
            "data",
            "Data",
        ],
        *[
            "Leasing Project9_13_2024",
            "Project9_6_2024",
            "Project09_13_2024",
            "CMAResult",
            "Carrier Need",
        ],
    ]
    TOWNS = [
        (38.5, -98.0),
        (38.5, -97.99),
        (52.0, 179.999),
        (52.0, -179.999),
        (89.996, 10.0),
        (-0.001, 0.001),
    ]

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.towers = [f"T{i:03}" for i in range(220)] + [
            "t001",
            " T002",
            "",
            "Ｔ1",
            "𝐓1",
        ]

    def mostly(self, default: object, *alternatives: object) -> object:
        return default if self.random() < 0.85 else self.choice(alternatives)

    def key(self) -> str | None:
        """Return a skewed ``site_no``: about a third of all rows share one hot key."""
        return (
            "T000"
            if self.random() < 0.33
            else self.mostly(self.choice(self.towers), None, "t003 ", "T999", "é1")
        )

    def moment(self, day_slice: slice = slice(None)) -> datetime:
        return datetime(*self.choice(self.DAYS[day_slice])) + timedelta(
            seconds=self.mostly(0, 1, 9000, 86399)
        )

    def amount(self) -> Decimal | None:
        cents = self.mostly(
            self.choice([10000, 10001, 12550, 20000]), 0, -5000, 99_999_999_99, None
        )
        return None if cents is None else Decimal(cents).scaleb(-2)

    def position(self) -> dict:
        latitude, longitude = self.choice(self.TOWNS)
        jitter = self.choice([0, 0.0003, 0.003, 0.02])
        nearby_coords = (
            latitude + self.uniform(-jitter, jitter),
            longitude + self.uniform(-jitter, jitter),
        )
        invalid_coords = [
            (None, 5.0),
            (float("nan"), 5.0),
            (-98.0, 38.5),
            (38.5, float("inf")),
        ]
        return dict(
            zip(
                ("latitude", "longitude"),
                self.mostly(nearby_coords, (38.5, 98.0), *invalid_coords),
            )
        )

    def site(self, site_no: str | None) -> dict:
        return self.position() | {
            "site_no": site_no,
            "site_name": self.choice(self.NAMES),
            "city": "Oakton",
            "status_of_progress": self.mostly(
                self.choice(["Built", "Built", None]), "built", "Planned", ""
            ),
            "site_cluster_name": self.mostly(
                site_no, None, "T999", *self.choices(self.towers[:40], k=8)
            ),
            "date_start": self.mostly(self.moment(slice(10)), None, self.moment()),
            "othvr_date": self.mostly(
                self.choice([None, self.moment(slice(10))]), self.moment()
            ),
            "display_on_web": self.mostly("Yes", "Yes", "Yes ", "No", None),
            "acquisition_name": self.choice(["North", "(all)", None]),
            "site_status": self.mostly("Active", "ACTIVE", None),
            "site_category": self.mostly("Tower", "Rooftop"),
            "site_class": self.mostly("Owned", "Managed"),
            "country": self.mostly(
                self.choice(["Canada", "United States"]), "USA", None
            ),
            "state": self.choice(["KS", "KS", "QC", "(none)", None]),
            "structure_type": self.choice(["Monopole", "Guyed", None]),
            "height_feet": self.mostly(
                self.choice([90.0, 300.0]), None, float("nan"), -5.0, 1e308
            ),
            "project_type": self.choice(["New Build", None]),
        }

    def lease(self, _site_no: str | None = None) -> dict:
        return {
            "lease_id": self.mostly(self.randrange(600), None, 7),
            "site_no": self.key(),
            "tenant": self.choice(self.CARRIERS),
            "is_active": self.mostly("No", "Yes", "Yes", "Yes", "yes", None),
            "commencement_date": self.mostly(
                self.moment(slice(12)), None, self.moment()
            ),
            "termination_date": self.mostly(
                self.moment(slice(3, None)), None, self.moment()
            ),
            "monthly_rent": self.amount(),
            "renews_lease_id": self.mostly(self.randrange(600), None, 7, 8),
        }

    def update(self, update_id: int) -> dict:
        changed_at = datetime(2024, 9, 14) + timedelta(
            days=self.choice([0, 1, 50, 74, 75]), hours=self.choice([0, 23])
        )
        delay = timedelta(
            hours=self.choice([0, 1, 24, 168]), seconds=self.mostly(0, 1, -1)
        )
        op = self.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        payload = self.lease() | {"is_active": self.choice(["Yes", "Yes", "No", None])}
        cdc_metadata = {
            "op": op,
            "changed_at": changed_at,
            "received_at": changed_at + delay,
        }
        keys = {
            "update_id": update_id,
            "lease_id": self.choice([7, self.randrange(40), self.randrange(700)]),
        }
        return (
            (self.mostly({}, payload) if op == "delete" else payload)
            | cdc_metadata
            | keys
        )

    def deal(self) -> dict:
        return {
            "deal_id": self.mostly(self.randrange(900), None),
            "site_no": self.key(),
            "deal_status": self.choice(
                ["Fully Executed"] * 4
                + ["Dead Deal"] * 3
                + ["dead deal", "Application", None]
            ),
            "carrier": self.choice(self.CARRIERS),
            "deal_type": self.choice(["Colocation", "Inquiry", None]),
            "opened_at": self.mostly(self.moment(), None),
            "closed_at": self.mostly(self.moment(slice(4, 15)), None),
            "proposed_rent": self.amount(),
        }

    def need(self) -> dict:
        scores = {
            column: self.choice(["87", "12%", "NaN", "soon", None])
            for column in NEED_COLUMNS[::2]
        }
        return {
            "site_no": self.key(),
            **scores,
            **{column: self.choice(self.NEEDS) for column in NEED_COLUMNS[1::2]},
        }

    def project(self) -> dict:
        return {
            "site_no": self.key(),
            "created_date": self.choice(self.DATE_TEXTS),
            "decom_status": self.choice(["Approved", None]),
            "decom_project_status": self.choice(
                ["Active", "Complete", "Complete", "complete", "Cancelled", None]
            ),
            "decom_date": self.choice(self.DATE_TEXTS),
        }

    def removal(self) -> dict:
        return {
            "site_no": self.key(),
            "restored_at": self.mostly(self.moment(), None),
            "total_cost": self.amount(),
        }

    def figures(self) -> dict:
        row = {column: self.amount() for column in FINANCIAL_COLUMNS}
        total_expenses = sum(row[column] or 0 for column in EXPENSE_COLUMNS)
        return row | {
            "site_no": self.key(),
            "tcf_status": self.choice(["Negative", None]),
            "site_monthly_percentage_rev_share": self.choice(
                [0.25, float("nan"), None]
            ),
            OPERATING_EXPENSES_COLUMN: self.mostly(
                total_expenses + Decimal(self.randrange(-2, 3)).scaleb(-2), None
            ),
            "monthly_site_tcf": self.mostly(-(self.amount() or 0), None),
        }

    def listing(self) -> dict:
        neighbor_no = self.mostly(f"C{self.randrange(400)}", None)
        return {
            "neighbor_no": neighbor_no,
            "site_owner": self.choice(self.OWNERS),
            "neighbor_name": self.choice(self.NAMES),
        }

    def neighbor(self) -> dict:
        distance = self.choice(
            [0.0, 0.1, 0.1, 0.9, -0.2, float("inf"), float("nan"), None]
        )
        return self.listing() | {"site_no": self.key(), "distance": distance}

    def download(self, file_id: int) -> dict:
        """Generate a file row with invalid content and a name that matches, or nearly matches, an export pattern."""
        stem = self.choice(self.FILE_STEMS) + self.choice(
            ["", "", " (9)", "(10)", " (010)", "x"]
        )
        return {
            "file_id": file_id,
            "folder": self.choice(["a", "a", "a", "b", "c", ""]),
            "account": self.mostly("a.n", "ann"),
            "file_name": stem
            + self.mostly(self.choice([".xlsx", ".csv"]), ".XLSX", ".csv.bak"),
            "modified_at": self.moment(),
            "file_bytes": self.choice([b"", b"junk"]),
        }

    def archive(
        self,
        rows: list[dict],
        row_factory: Callable,
        export_dates: list[tuple[int, int, int]],
    ) -> list[dict]:
        """Generate past snapshots with missing or changed rows, plus two on or after ``AS_OF`` that must be ignored."""
        return [
            self.mostly(
                row, row_factory(row["site_no"]) | {"lease_id": row.get("lease_id")}
            )
            | {"export_date": export_date}
            for export_date in [
                *[date(*date_parts) for date_parts in export_dates],
                AS_OF,
                AS_OF + timedelta(days=1),
            ]
            for row in rows
            if self.random() < 0.9
        ]

    def numbered(self, rows: list[dict]) -> list[dict]:
        """Assign unique ``src_order`` values that have gaps, may be negative and do not follow storage order."""
        return [
            row | {"src_order": order}
            for row, order in zip(rows, self.sample(range(-100, 20_000), len(rows)))
        ]
