"""Column definitions for the input tables, and fail-fast validation of required columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

DURATION_COLUMNS = (
    "vacancy_status",
    "termination_date",
    "vacant_since",
    "vacant_days",
    "vacant_months",
    "vacant_years",
)
DECOM_COLUMNS = ("decom_status", "decom_project_status", "decom_date")

# Columns that have the same header in the source exports and in the display report.
SITE_HEADERS = {
    "site_no": "Site No",
    "site_name": "Site Name",
    "status_of_progress": "Status Of Progress",
    "site_cluster_name": "SiteClusterName",
    "date_start": "Date Start",
    "othvr_date": "OTHVRDate",
    "display_on_web": "Display On Web",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "acquisition_name": "Acquisition Name",
}
NEED_HEADERS = {
    "att_tlup": "AT&T TLUP",
    "att_need": "AT&T Overall Need",
    "tmo_tlup": "TMO TLUP",
    "tmo_need": "TMO Overall Need",
    "vzw_tlup": "VZW TLUP",
    "vzw_need": "VZW Overall Need",
}
FINANCIAL_HEADERS = {
    "tcf_status": "TCF Status",
    "gross_monthly_rent": "Gross Monthly Rent",
    "site_monthly_percentage_rev_share": "Site Monthly Percentage Rev Share",
    "monthly_fixed_rev_share": "Monthly Fixed Rev Share",
    "net_monthly_rent": "Net Monthly Rent",
    "monthly_cam": "Monthly CAM",
    "net_monthly_rent_incl_cam": "Net Monthly Rent Incl. CAM",
    "monthly_ground_rent": "Monthly Ground Rent",
    "monitoring_expense": "Monitoring Expense",
    "insurance_expense": "Insurance Expense",
    "property_tax_expense": "Property Tax Expense",
    "utilities_expense": "Utilities Expense",
    "maintenance_expense": "Maintenance Expense",
    "monthly_site_operating_expenses": "Monthly Site Operating Expenses",
    "monthly_site_tcf": "Monthly Site TCF",
    "monthly_site_tcf_incl_cam": "Monthly Site TCF Incl. CAM",
}

# Columns that the report adds to each tower, in report order, mapped to their display headers.
ADDED_HEADERS = {
    "vacancy_status": "Naked Status",
    "termination_date": "Tenant Termination Date",
    "vacant_since": "Naked Date",
    "vacant_months": "Naked Months",
    "vacant_years": "Naked Years",
    "open_deals": "Deals In-Progress",
    "att_deal": "AT&T In-Progress Deal",
    "dish_deal": "Dish In-Progress Deal",
    "tmo_deal": "T-Mobile In-Progress Deal",
    "vzw_deal": "Verizon In-Progress Deal",
    "other_deal": "Other In-Progress Deal",
    **NEED_HEADERS,
    "carriers_with_need": "Number of Carriers with Need",
    "decom_status": "Decom Status",
    "decom_project_status": "Decom Project Status",
    "decom_date": "Decom Date",
    **FINANCIAL_HEADERS,
    "att_nearby": "ATT HRR under 1/2 mi",
    "tmo_nearby": "T-Mobile HRR under 1/2 mi",
    "vzw_nearby": "Verizon HRR under 1/2 mi",
}

# Site columns used only by the back office, in source order, mapped to their headers.
BACK_OFFICE_HEADERS = {
    "address_line_2": "Address Line 2",
    "ground_elevation_feet": "Ground Elevation (feet)",
    "owner_site_id": "Owner Site ID",
    "tower_owner": "Tower Owner",
    "fcc_registration_number": "FCC Registration Number",
    "legal": "Legal",
    "leasing_project_manager": "Leasing Project Manager",
    "real_estate_poc": "Real Estate POC",
    "fiber": "Fiber",
    "faa_height": "FAA Height",
    "lockbox_address": "LockBox Address",
    "faa_ht_agl": "FAA Ht_AGL",
    "faa_study_no": "FAA Study No",
    "bta_name": "BTA Name",
    "mta_name": "MTA Name",
    "msa_rsa_name": "MSA/RSA Name",
    "bea_name": "BEA Name",
    "mortgage_recorded": "Mortgage Recorded",
    "drone_inspection_date": "Drone Inspection Date",
    "sir_inspection_date": "SIR Inspection Date",
    "project_type": "ProjectType",
}

NEED_COLUMNS = tuple(NEED_HEADERS)
FINANCIAL_COLUMNS = tuple(FINANCIAL_HEADERS)

OPERATING_EXPENSES_COLUMN = "monthly_site_operating_expenses"
EXPENSE_COLUMNS = (
    "monthly_ground_rent",
    "monitoring_expense",
    "insurance_expense",
    "property_tax_expense",
    "utilities_expense",
    "maintenance_expense",
)

# Columns that the vacancy rules and enrichments read from each table. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "sites": (
        "site_no",
        "status_of_progress",
        "site_cluster_name",
        "date_start",
        "othvr_date",
        "display_on_web",
    ),
    "leases": ("site_no", "is_active", "commencement_date", "termination_date"),
    "deals": ("site_no", "deal_status", "carrier"),
    "needs": ("site_no", *NEED_COLUMNS),
    "decom": ("site_no", "created_date", *DECOM_COLUMNS),
    "financials": ("site_no", *FINANCIAL_COLUMNS),
    "neighbors": ("site_no", "site_owner", "neighbor_name", "distance"),
    "structures": ("site_owner", "neighbor_name", "latitude", "longitude"),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns. ``missing`` lists them by table."""

    def __init__(self, missing: Mapping[str, list[str]]) -> None:
        self.missing = dict(missing)
        super().__init__(
            "; ".join(
                f"{table} lacks {', '.join(columns)}"
                for table, columns in missing.items()
            )
        )


def require_columns(
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Iterable[str]] = REQUIRED_COLUMNS,
) -> None:
    """Validate required columns up front, raising a single error that lists all missing columns by table."""
    missing = {}
    for table_name, df in tables.items():
        if missing_columns := [
            column for column in required[table_name] if column not in df.columns
        ]:
            missing[table_name] = missing_columns
    if missing:
        raise MissingColumnsError(missing)
