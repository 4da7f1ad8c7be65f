"""Skew-handling operators match their standard equivalents and distribute hot keys across tasks."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from idlemast import catalog
from idlemast.operators import archive, drift, keyed, ordered, tenancy
from tests.comparing import assert_rows_equal, rows_of
from tests.work_done import rows_made

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the keys are ``hot`` and a sixth are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN string(id % 50) END AS key"
    return spark.range(3000).selectExpr(
        "id AS src_order",
        key_expr,
        "if(id % 400 < 5, pmod(hash(id), 90), NULL) AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_HOT_KEYS", 5)
    right = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("2", 3), (None, 4), ("absent", 5)],
        "key string, tag int",
    )
    assert_rows_equal(
        keyed.salted_join(rows, right, ["key"], how, slice_rows=10),
        rows_of(rows.join(right, "key", how)),
    )


def test_only_hot_keys_are_salted(rows):
    salted_df, replicated_df = keyed.with_salt(
        rows, rows.select("key").distinct(), ["key"], ["src_order"], slice_rows=100
    )
    assert (
        salted_df.groupBy("key", keyed.SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )
    assert_rows_equal(
        replicated_df.groupBy("key").count().filter("count > 1"), [("hot", 10)]
    )


def test_salted_join_rejects_join_type_that_would_duplicate_rows(rows):
    with pytest.raises(ValueError, match="full"):
        keyed.salted_join(rows, rows, ["key"], "full")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_match_window_function(rows, keys):
    order_by = [F.desc("value"), "src_order"]
    amount = F.col("src_order") % 7
    window = Window.partitionBy(*keys)
    sums = [F.sum(amount).over(window), F.sum(amount).over(window.orderBy(*order_by))]
    assert_rows_equal(
        ordered.with_running_sums(rows, keys, order_by, {"sum": amount}),
        rows_of(rows.select("*", *sums)),
    )


def test_previous_value_matches_window_function(rows, configure):
    configure({"spark.sql.shuffle.partitions": "60"})
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("src_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.select(
        "*", F.last("value", ignorenulls=True).over(preceding_window)
    )
    assert_rows_equal(
        ordered.with_previous_value(rows, ["key"], ["src_order"], "value", "previous"),
        rows_of(expected),
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize(
    ("time_type", "origin"),
    [("date", date(2024, 1, 1)), ("timestamp_ntz", datetime(2024, 1, 1))],
)
def test_asof_join_matches_brute_force(spark, monkeypatch, forward, time_type, origin):
    monkeypatch.setattr(keyed, "SLICE_ROWS", 20)
    choice = random.Random(1).choice
    times = [None, *[origin + timedelta(days=day) for day in range(40)]]
    rows, events = (
        [
            (choice(["hot", "hot", "a", "b", None]), choice(times), n)
            for n in range(size)
        ]
        for size in (400, 90)
    )

    def find_nearest_event(key, time):
        candidates = [
            (at - time, n)
            for event_key, at, n in events
            if key and event_key == key and at and time
        ]
        gaps = [
            (abs(gap), n)
            for gap, n in candidates
            if not gap or (gap > timedelta(0)) == forward
        ]
        return min(gaps, default=(None, None))[1]

    left = spark.createDataFrame(rows, f"key string, at {time_type}, id int")
    right = spark.createDataFrame(events, f"key string, at {time_type}, event int")
    joined_df = ordered.asof_join(left, right, ["key"], "at", "event", forward)
    assert_rows_equal(
        joined_df,
        [(key, time, n, find_nearest_event(key, time)) for key, time, n in rows],
    )


@pytest.mark.parametrize("ids", [8000, 24_000])
def test_export_drift_scales_partition_count_with_input_size(
    spark, monkeypatch, configure, ids
):
    monkeypatch.setattr(drift, "_CELLS_PER_TASK", 4000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    exports = spark.range(2 * ids, numPartitions=2).selectExpr(
        f"date_add(DATE '{first_day}', int(id % 2)) AS export_date",
        "id div 2 + id % 2 * 100 AS lease_id",
        "if(id % 4 < 2, 'hot', NULL) AS site_no",
    )
    expected = [
        (first_day, "lease_id", ids, 0, ids, None, None, None, None),
        (first_day, "site_no", ids, ids // 2, 1, None, None, None, None),
        (second_day, "lease_id", ids, 0, ids, 100, 100, 100 / ids, False),
        (second_day, "site_no", ids, ids // 2, 1, 0, 0, 0.0, False),
    ]
    with (
        rows_made(spark, "Exchange", "shuffle records written") as shuffle_records,
        rows_made(spark, "Exchange", "number of partitions") as partition_counts,
    ):
        assert_rows_equal(
            drift.compute_export_drift(exports, [first_day, second_day]), expected
        )
    assert (
        max(
            records / partitions
            for records, partitions in zip(
                shuffle_records, partition_counts, strict=True
            )
        )
        < 2100
    )
    # Each id is shuffled once per export; the hot key and nulls are pre-aggregated to counts.
    assert sum(shuffle_records) < 2.1 * ids


@pytest.mark.parametrize("placeholders", [0, 6000])
def test_lease_versions_shuffle_once_and_pre_aggregate_hot_key(
    spark, monkeypatch, placeholders
):
    monkeypatch.setattr(keyed, "SLICE_ROWS", 100)
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    num_leases = 500
    exports = spark.range(3 * num_leases + placeholders, numPartitions=2).selectExpr(
        "id AS src_order",
        f"date_add(DATE '{days[0]}', int(id % 3)) AS export_date",
        f"least(id div 3, {num_leases}) AS lease_id",
        f"string(if(id < {3 * num_leases + 3}, id div 3, id)) AS site_no",
        "if(id % 3 = 2, 'No', 'Yes') AS is_active",
        *[
            f"CAST(NULL AS timestamp_ntz) AS {column}"
            for column in ("commencement_date", "termination_date")
        ],
    )
    versions = [(1, days[0], days[2], "Yes"), (2, days[2], None, "No")]
    expected = [
        (lease_id, version, valid_from, valid_to, str(lease_id), is_active, None, None)
        for lease_id in range(num_leases + bool(placeholders))
        for version, valid_from, valid_to, is_active in versions
    ]
    with rows_made(spark, "Exchange", "shuffle records written") as shuffle_records:
        assert_rows_equal(archive.build_lease_versions(exports, days), expected)
    assert sum(shuffle_records) < 1.1 * 3 * num_leases


@pytest.mark.parametrize("slice_rows", [1, 100])
def test_lease_versions_handle_edge_cases(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(keyed, "SLICE_ROWS", slice_rows)
    days = [date(2024, 1, day) for day in (1, 2, 3, 4)]
    # Maps each lease id to its site numbers per export, in file order.
    sites_by_lease = {
        None: [["A"], ["A", "B"], [], []],
        1: [[None], [None, "A"], [None, None], [""]],
        2: [["A"], [], ["A"], []],
        3: [["A", "B"], ["B", "A"], ["A"], ["A"]],
    }
    rows = [
        (day, lease, site)
        for lease in sites_by_lease
        for day, sites in zip(days, sites_by_lease[lease])
        for site in sites
    ]
    exports = spark.createDataFrame(
        [(order, *row, None, None, None) for order, row in enumerate(rows)] * 2,
        "src_order bigint, export_date date, lease_id bigint, site_no string, is_active string, "
        "commencement_date timestamp_ntz, termination_date timestamp_ntz",
    )
    expected = [
        *[(1, 1, days[0], days[3], None), (1, 2, days[3], None, "")],
        *[(2, 1, days[0], days[1], "A"), (2, 2, days[2], days[3], "A")],
        *[
            (3, 1, days[0], days[1], "A"),
            (3, 2, days[1], days[2], "B"),
            (3, 3, days[2], None, "A"),
        ],
    ]
    assert_rows_equal(
        archive.build_lease_versions(exports, days),
        [(*version, None, None, None) for version in expected],
    )
    assert_rows_equal(archive.build_lease_versions(exports.limit(0), days), [])


@pytest.mark.parametrize("hot_deals", [0, 900])
def test_deals_join_lease_timelines_without_reshuffling_them(
    spark, monkeypatch, hot_deals
):
    monkeypatch.setattr(keyed, "SLICE_ROWS", 100)
    monkeypatch.setattr(keyed, "TASK_ROWS", 200)
    num_towers = 1000
    leases = spark.range(num_towers, numPartitions=2).selectExpr(
        "id AS src_order",
        "id AS lease_id",
        "string(id) AS site_no",
        "'No' AS is_active",
        "TIMESTAMP_NTZ '2024-01-01' AS commencement_date",
        "TIMESTAMP_NTZ '2024-01-10' AS termination_date",
    )
    deals = spark.range(num_towers + hot_deals, numPartitions=2).selectExpr(
        "id AS src_order",
        f"string(if(id < {num_towers}, id, 0)) AS site_no",
        "if(id % 2 = 0, TIMESTAMP_NTZ '2024-01-05', TIMESTAMP_NTZ '2024-01-13') AS opened_at",
    )
    expected = [
        (n, str(n if n < num_towers else 0), *((0, 3) if n % 2 else (1, None)))
        for n in range(num_towers + hot_deals)
    ]
    with (
        rows_made(spark, "Exchange", "shuffle records written") as shuffle_records,
        rows_made(spark, "Exchange", "number of partitions") as partition_counts,
    ):
        assert_rows_equal(tenancy.tenants_at_deal_opening(deals, leases), expected)
    # Each lease id, lease and deal is shuffled once.
    assert sum(shuffle_records) < 1.1 * (3 * num_towers + hot_deals)
    assert max(partition_counts) >= (2 * num_towers + hot_deals) / keyed.TASK_ROWS


@pytest.mark.parametrize(
    ("slice_rows", "tasks"), [(1, 5), (4, 5), (4, None), (100, 5), (100, 3)]
)
def test_asof_join_handles_edge_cases_with_prepartitioned_events(
    spark, monkeypatch, configure, slice_rows, tasks
):
    monkeypatch.setattr(keyed, "SLICE_ROWS", slice_rows)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    early, middle, late = (date(2024, 1, day) for day in (1, 2, 3))
    events = [
        (1, middle, 7),
        (1, middle, 6),
        (1, late, None),
        (1, None, 1),
        (2, early, 8),
        (None, early, 9),
    ]
    matches = {1: [None, None, 6, 6], 2: [None, 8], 3: [None, None], None: [None] * 4}
    expected = [
        (key, *match)
        for key in matches
        for match in zip([None, early, middle, late], matches[key])
    ] * 2
    left = spark.createDataFrame([row[:2] for row in expected], "key int, at date")
    right = spark.createDataFrame(
        events * 2, "key bigint, at date, event int"
    ).repartition(5, "key")

    def join_events(df, events_df):
        return ordered.asof_join(df, events_df, ["key"], "at", "event", tasks=tasks)

    assert_rows_equal(join_events(left, right), expected)
    assert_rows_equal(
        join_events(left, right.limit(0)), [(key, at, None) for key, at, _ in expected]
    )
    assert_rows_equal(join_events(left.limit(0), right), [])


@pytest.mark.parametrize("slice_rows", [1, 100])
def test_occupancy_timeline_and_deal_tenants_handle_edge_case_leases(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(keyed, "SLICE_ROWS", slice_rows)

    def to_timestamp(day):
        return day and datetime(2024, 1, day, 9)

    # (lease_id, site_no, is_active, commencement day, termination day), in file order.
    lease_rows = [
        *[(1, "A", "No", 1, 5), (1, "B", "Yes", 1, None), (2, "A", "No", 5, 9)],
        *[
            (None, "C", "Yes", 2, None),
            (None, "C", "Yes", 2, None),
            (3, None, "Yes", 1, None),
            (3, "C", "No", 1, 4),
        ],
        *[
            (4, "B", None, 1, None),
            (5, "B", "Yes", None, 3),
            (6, "B", "Yes", 3, 3),
            (7, "", "No", 1, 2),
        ],
    ]
    leases = spark.createDataFrame(
        [
            (order, *row[:3], to_timestamp(row[3]), to_timestamp(row[4]))
            for order, row in enumerate(lease_rows)
        ]
        * 2,
        "src_order bigint, lease_id bigint, site_no string, is_active string, "
        "commencement_date timestamp_ntz, termination_date timestamp_ntz",
    )
    expected_changes = [
        ("A", 1, 1, 1),
        ("A", 5, 0, 1),
        ("A", 9, -1, 0),
        ("C", 2, 2, 2),
        ("", 1, 1, 1),
        ("", 2, -1, 0),
    ]
    timeline = tenancy.build_occupancy_timeline(tenancy.deduplicate_leases(leases))
    assert_rows_equal(
        timeline,
        [
            (site, to_timestamp(day).date(), *counts)
            for site, day, *counts in expected_changes
        ],
    )

    expected_by_deal = {
        ("A", 5): (1, None),
        ("A", 9): (0, 0),
        ("B", 4): (0, None),
        ("C", 2): (2, None),
        ("", 7): (0, 5),
    }
    deal_openings = [*expected_by_deal, (None, 5), ("A", None)]
    deals = spark.createDataFrame(
        [
            (order, site, to_timestamp(day))
            for order, (site, day) in enumerate(deal_openings)
        ]
        * 2,
        "src_order bigint, site_no string, opened_at timestamp_ntz",
    )
    expected = [
        (order, site, *expected_by_deal[site, day])
        for order, (site, day) in enumerate(expected_by_deal)
    ] * 2
    assert_rows_equal(tenancy.tenants_at_deal_opening(deals, leases), expected)
    assert_rows_equal(
        tenancy.tenants_at_deal_opening(deals, leases.limit(0)),
        [(*row[:2], 0, None) for row in expected],
    )
