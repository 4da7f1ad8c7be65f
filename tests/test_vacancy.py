"""Check the vacancy rules and report comparison against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

import idlemast
from idlemast import MissingColumnsError, Rules
from idlemast.operators import changes, lookback, vacancy
from idlemast.schemas import DURATION_COLUMNS
from idlemast.sources.tables import Tables
from tests.comparing import assert_rows_equal, rows_of
from tests.portfolios import AS_OF, to_arrow_table, vacant_tower
from tests.worked_example import TABLES

NEVER_LEASED_ROWS = [
    ("T01", "Always Naked", None, date(2015, 6, 1), 3392, 113, 9),
    ("T07", "Always Naked", None, date(2024, 1, 1), 256, 8, 0),
    ("T10", "Always Naked", None, date(2016, 1, 1), 3178, 105, 8),
    ("T13", "Always Naked", None, date(2020, 5, 5), 1592, 53, 4),
    ("T14", "Always Naked", None, date(2014, 1, 1), 3908, 130, 10),
]
FUTURE_TERMINATION_ROW = (
    "T15",
    "Naked",
    date(2024, 10, 28),
    date(2024, 10, 28),
    -45,
    -1,
    0,
)
FIRST_LEASE_ROW = ("T02", "Naked", date(2018, 3, 31), date(2018, 3, 31), 2358, 78, 6)
LATEST_LEASE_ROW = ("T02", "Naked", date(2022, 12, 31), date(2022, 12, 31), 622, 20, 1)


@pytest.fixture
def sites(spark):
    return spark.createDataFrame(to_arrow_table("sites", TABLES["sites"]))


@pytest.fixture
def leases(spark):
    return spark.createDataFrame(to_arrow_table("leases", TABLES["leases"]))


def format_site_numbers(df) -> str:
    return " ".join(site_no for (site_no,) in rows_of(df.select("site_no")))


def test_vacant_sites(sites, leases):
    vacant_df = idlemast.vacant_sites(sites, leases, AS_OF)
    assert format_site_numbers(vacant_df) == "T01 T02 T05 T07 T10 T13 T14 T15"
    assert vacant_df.columns == sites.columns


def test_shorter_lookback_excludes_fewer_towers(sites, leases):
    vacant_df = idlemast.vacant_sites(sites, leases, AS_OF, Rules(lookback_months=6))
    assert format_site_numbers(vacant_df) == "T01 T02 T05 T06 T07 T09 T10 T13 T14 T15"


@pytest.mark.parametrize(
    ("pick", "twice_leased"),
    [
        ("latest", [LATEST_LEASE_ROW]),
        ("first", [FIRST_LEASE_ROW]),
        ("all", [FIRST_LEASE_ROW, LATEST_LEASE_ROW]),
    ],
)
def test_vacancy_duration(sites, leases, pick, twice_leased):
    candidates_df = idlemast.vacant_sites(sites, leases, AS_OF)
    durations_df = idlemast.vacancy_duration(
        candidates_df, leases, AS_OF, Rules(lease_pick=pick)
    )
    assert_rows_equal(
        durations_df.select("site_no", *DURATION_COLUMNS),
        [*NEVER_LEASED_ROWS, FUTURE_TERMINATION_ROW, *twice_leased],
    )


def test_vacancy_duration_accepts_arbitrary_candidates(spark, leases):
    rows = [
        ("T06", None, None),
        ("T05", None, None),
        ("X", "9/3/2024", None),
        (None, None, None),
    ]
    candidates_df = spark.createDataFrame(
        rows, "site_no string, date_start string, othvr_date date"
    )
    durations_df = idlemast.vacancy_duration(
        candidates_df, leases.drop("src_order"), AS_OF
    )
    assert durations_df.columns == [*candidates_df.columns, *DURATION_COLUMNS]
    assert_rows_equal(
        durations_df.select("site_no", "vacant_days"), [("T06", 135), ("X", 10)]
    )


@pytest.mark.parametrize("pick", ["latest", "first", "all"])
def test_fused_operators_match_unfused_equivalents(spark, odd_tables, pick):
    tables = Tables(spark, odd_tables)
    rules = Rules(lease_pick=pick)
    args = (tables.leases, AS_OF, rules)
    unfused_df = vacancy.vacancy_duration(
        vacancy.vacant_sites(tables.sites, *args), *args
    )
    assert_rows_equal(
        vacancy.get_vacant_sites_with_duration(tables.sites, *args), rows_of(unfused_df)
    )
    report_sites_df = vacancy.report_sites(tables.sites, *args).select(
        "site_no", *DURATION_COLUMNS
    )
    assert_rows_equal(
        vacancy.compute_report_durations(tables.sites, *args), rows_of(report_sites_df)
    )


def test_sites_are_deduplicated_before_dropping_missing_start_dates(spark, leases):
    rows = [
        vacant_tower("A", site_name="built"),
        vacant_tower("A", site_name="no status", status_of_progress=None),
        vacant_tower("B"),
        vacant_tower("B", status_of_progress=None, date_start=None),
    ]
    result = idlemast.report_sites(
        spark.createDataFrame(to_arrow_table("sites", rows)), leases, AS_OF
    )
    assert_rows_equal(result.select("site_no", "site_name"), [("A", "no status")])


def test_result_is_independent_of_partitioning_without_src_order(spark, odd_tables):
    tables = Tables(spark, odd_tables)
    sites = tables.sites.drop("src_order")
    leases = tables.leases.drop("src_order")
    repartitioned_result = idlemast.report_sites(
        sites.repartition(5), leases.repartition(3), AS_OF
    )
    assert_rows_equal(
        repartitioned_result, rows_of(idlemast.report_sites(sites, leases, AS_OF))
    )


def test_exclusion_reasons(sites, leases):
    excluded_df = idlemast.exclusion_reasons(sites, leases, AS_OF).filter(
        "outcome <> 'reported'"
    )
    expected = [
        ("T03", "active_lease", 2),
        ("T04", "pending_lease", 2),
        ("T05", "open_ended_lease", 1),
        ("T06", "recent_with_lease", 1),
        ("T08", "unmarketable", 1),
        ("T09", "recent_notice", 1),
        ("T11", "not_built", None),
        ("T12", "not_cluster_head", None),
        ("T13", "no_start_date", 0),
        ("T14", "no_start_date", 0),
        ("T16", "unmarketable", 1),
    ]
    assert_rows_equal(excluded_df, expected)


@pytest.mark.parametrize(
    "noticed",
    [datetime(2023, 8, 28), datetime(2023, 8, 28, 9), datetime(2023, 8, 31)],
    ids=str,
)
def test_tower_enters_report_exactly_on_predicted_date(spark, leases, noticed):
    sites = spark.createDataFrame(
        to_arrow_table("sites", [vacant_tower("A", othvr_date=noticed)])
    )
    enters_on = (
        lookback.find_upcoming_vacant_towers(sites, leases, AS_OF).first().enters_on
    )
    assert format_site_numbers(idlemast.report_sites(sites, leases, enters_on)) == "A"
    assert (
        format_site_numbers(
            idlemast.report_sites(sites, leases, enters_on - timedelta(days=1))
        )
        == ""
    )


def test_error_lists_missing_columns(sites, leases):
    with pytest.raises(
        MissingColumnsError, match="leases lacks is_active, termination_date"
    ):
        idlemast.vacant_sites(
            sites, leases.drop("is_active", "termination_date"), AS_OF
        )


@pytest.mark.parametrize(
    "settings", [{"lease_pick": "last"}, {"lookback_months": -1}, {"radius_miles": 0}]
)
def test_invalid_rules_are_rejected(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Rules(**settings)


def test_vacancy_changes_compares_keys_only_and_preserves_duplicates(
    spark, monkeypatch
):
    def make_sites_df(*keys):
        return spark.createDataFrame(
            list(enumerate(keys)), "ignored int, site_no string"
        )

    monkeypatch.setattr(changes, "_COPIES_PER_TASK", 2)
    old_df = make_sites_df("T01", None, *["T03"] * 5)
    new_df = make_sites_df("T02", "T01", "T01", None, None)
    assert_rows_equal(
        idlemast.vacancy_changes(old_df, new_df),
        [("T02", "New naked site"), *[("T03", "No longer naked")] * 5],
    )
    assert_rows_equal(
        idlemast.vacancy_changes(make_sites_df("T01", "T02"), new_df),
        [(None, "New naked site")] * 2,
    )
    assert_rows_equal(idlemast.vacancy_changes(old_df, old_df), [])
