"""Definitions of the seven export kinds: file name patterns, file formats and required headers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from idlemast.functions.money import AMOUNT
from idlemast.schemas import (
    ADDED_HEADERS,
    BACK_OFFICE_HEADERS,
    FINANCIAL_HEADERS,
    NEED_HEADERS,
    SITE_HEADERS,
)

TIMESTAMP = "timestamp_ntz"
NUMBER = "double"

# Strings that are treated as null when they match the entire cell.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The numeric suffix that a browser adds to a repeated download, as in "data (2).xlsx".
_VERSION_SUFFIX_PATTERN = r"(?: ?\((\d{1,9})\))?"


@dataclass(frozen=True)
class ExportKind:
    """The file format and schema of one kind of export.

    Attributes:
        name: The name of the target table.
        file_name: A regular expression that matches the whole file name.
        headers: A mapping from column name to source header.
        types: The data types of the non-string columns.
        optional: The columns that may be missing from a file.
        encoding: The character encoding of a CSV export, or ``None`` for a workbook.
        sheet: The sheet that holds a workbook's data. Defaults to the first sheet.
        keeps_all_but: If set, a workbook's undeclared columns are also loaded, except those with these headers.
    """

    name: str
    file_name: str
    headers: Mapping[str, str]
    types: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    encoding: str | None = None
    sheet: str | None = None
    keeps_all_but: frozenset[str] | None = None

    @property
    def name_pattern(self) -> str:
        """The ``file_name`` pattern, anchored at both ends."""
        return rf"(?s)\A{self.file_name}\z"

    @property
    def required_headers(self) -> tuple[str, ...]:
        """The headers that a file must have to pass validation."""
        return tuple(
            header
            for column, header in self.headers.items()
            if column not in self.optional
        )

    def columns_of(self, data_type: str) -> list[str]:
        """Return the columns that ``types`` declares as ``data_type``, in header order."""
        return [
            column for column in self.headers if self.types.get(column) == data_type
        ]


SITES = ExportKind(
    "sites",
    r"Site_.*\.xlsx",
    SITE_HEADERS,
    {
        "date_start": TIMESTAMP,
        "othvr_date": TIMESTAMP,
        "latitude": NUMBER,
        "longitude": NUMBER,
    },
    keeps_all_but=frozenset([*BACK_OFFICE_HEADERS.values(), *ADDED_HEADERS.values()]),
)
LEASES = ExportKind(
    "leases",
    r"Tenant_.*\.xlsx",
    {
        "site_no": "Site No",
        "is_active": "Tenant Lease Is Active",
        "commencement_date": "Tenant Commencement Date",
        "termination_date": "Tenant Termination Date",
    },
    {"commencement_date": TIMESTAMP, "termination_date": TIMESTAMP},
)
DEALS = ExportKind(
    "deals",
    r"Leasing Project\d.*\.csv",
    {
        "site_no": "Site Number",
        "deal_status": "Deal Status",
        "carrier": "Reporting Relationship",
        "notes": "Notes",
    },
    optional=("notes",),
    encoding="UTF-8",
)
NEEDS = ExportKind(
    "needs",
    rf"Carrier Need{_VERSION_SUFFIX_PATTERN}\.csv",
    {"site_no": "Site No", **NEED_HEADERS},
    encoding="ISO-8859-1",
)
DECOM = ExportKind(
    "decom",
    r"Project\d.*\.csv",
    {
        "site_no": "Site Number",
        "created_at": "Created Date",
        "decom_status": "Legacy Decom Status",
        "decom_project_status": "Project Status",
        "decom_date": "TTD Complete Property Restored (A)",
    },
    {"created_at": TIMESTAMP},
    encoding="UTF-8",
)
FINANCIALS = ExportKind(
    "financials",
    rf"data{_VERSION_SUFFIX_PATTERN}\.xlsx",
    {"site_no": "Tower Number", **FINANCIAL_HEADERS},
    {
        **{column: AMOUNT for column in FINANCIAL_HEADERS if column != "tcf_status"},
        "site_monthly_percentage_rev_share": NUMBER,
    },
)
NEIGHBORS = ExportKind(
    "neighbors",
    rf"CMAResult{_VERSION_SUFFIX_PATTERN}\.xlsx",
    {
        "site_no": "Site Search ID",
        "site_owner": "Site Owner",
        "neighbor_name": "Site Name",
        "distance": "Distance",
    },
    {"distance": NUMBER},
    sheet="Raw Data Report",
)

KINDS = (SITES, LEASES, DEALS, NEEDS, DECOM, FINANCIALS, NEIGHBORS)
