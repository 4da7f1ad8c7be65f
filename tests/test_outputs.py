"""Published outputs survive a failed rerun. All failures in these tests are simulated."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from idlemast.plans.history.published import (
    compare_reports,
    publish_history,
    publish_report,
)
from idlemast.sources import folders
from idlemast.sources.csv_files import read_csv, write_csv
from idlemast.sources.outputs import (
    publish,
    list_published_days,
    recover_daily_partitions,
)
from idlemast.sources.versioned import AppendTable
from tests.comparing import assert_rows_equal

DAY = date(2024, 9, 13)
WRITERS = {
    f"table/as_of={DAY}": lambda df, output: publish(df, output, "table", DAY),
    f"report/as_of={DAY}": lambda df, output: publish_report(df, output, DAY),
    f"vacancy_history/as_of={DAY}": lambda df, output: publish_history(
        with_as_of(df), output, [DAY]
    ),
    "request/20240913": lambda df, output: write_csv(df, output, "request/20240913"),
}


def towers(spark, count: int, months_expr: str = "id"):
    columns = [
        "string(id) AS site_no",
        "'Naked' AS vacancy_status",
        "DATE '2020-01-01' AS vacant_since",
    ]
    return spark.range(0, count, 1, 4).selectExpr(
        *columns, f"bigint({months_expr}) AS vacant_months"
    )


def with_as_of(df):
    return df.withColumn("as_of", F.lit(DAY))


def assert_published(spark, folder: str, count: int) -> None:
    stored_df = (
        read_csv(spark, folder, towers(spark, 0).schema)
        if "request" in folder
        else spark.read.parquet(folder)
    )
    assert_rows_equal(
        stored_df.select("vacant_months"), [(number,) for number in range(count)]
    )
    assert folders.is_complete(spark, folder)


@pytest.mark.parametrize("name", WRITERS)
def test_rerun_replaces_output_only_after_write_completes(
    spark, tmp_path_factory, name
):
    output = tmp_path_factory.mktemp("out")
    write = WRITERS[name]
    write(towers(spark, 3), str(output))
    with pytest.raises(Exception, match="disk full"):
        write(
            towers(spark, 40, "if(id = 39, raise_error('disk full'), id)"), str(output)
        )
    assert_published(spark, f"{output}/{name}", 3)

    for count in (5, 2):
        write(towers(spark, count), str(output))
    assert_published(spark, f"{output}/{name}", 2)
    assert_published(spark, f"{output}/_replaced/{name}/1", 3)
    assert_published(spark, f"{output}/_replaced/{name}/2", 5)


def test_publish_rolls_back_when_staging_move_fails(spark, tmp_path, monkeypatch):
    original_move = folders.move

    def fail_staging_move(spark, source: str, target: str) -> None:
        if "_staging" in source:
            raise OSError("refused")
        original_move(spark, source, target)

    publish(towers(spark, 3), str(tmp_path), "table", DAY)
    monkeypatch.setattr(folders, "move", fail_staging_move)
    with pytest.raises(OSError, match="refused"):
        publish(towers(spark, 5), str(tmp_path), "table", DAY)
    assert_published(spark, f"{tmp_path}/table/as_of={DAY}", 3)
    assert not list(tmp_path.glob("_staging*"))


def test_failed_first_run_publishes_nothing_and_publish_can_overwrite_its_source(
    spark, tmp_path
):
    with pytest.raises(Exception, match="disk full"):
        publish(
            towers(spark, 3, "raise_error('disk full')"), str(tmp_path), "table", DAY
        )
    assert list_published_days(spark, str(tmp_path), "table") == set()
    published_df = publish(towers(spark, 5), str(tmp_path), "table", DAY)
    publish(published_df.filter("vacant_months < 2"), str(tmp_path), "table", DAY)
    assert_published(spark, f"{tmp_path}/table/as_of={DAY}", 2)


def simulate_crash_after_renames(num_renames: int, monkeypatch, write) -> None:
    """Run ``write``, simulating a process crash after ``num_renames`` renames."""
    original_move = folders.move
    remaining_renames = iter(range(num_renames))

    def move_or_crash(spark, source: str, target: str) -> None:
        if next(remaining_renames, None) is None:
            raise OSError("killed")
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(folders, "move", move_or_crash)
        write()


@pytest.mark.parametrize(("moves", "in_force"), [(0, 3), (1, 3), (2, 5)])
def test_crash_between_renames_leaves_one_complete_report(
    spark, tmp_path, monkeypatch, moves, in_force
):
    output = str(tmp_path)
    previous_day = date(2024, 5, 31)
    publish_report(towers(spark, 1), output, previous_day)
    publish_report(towers(spark, 3), output, DAY)
    simulate_crash_after_renames(
        moves, monkeypatch, lambda: publish_report(towers(spark, 5), output, DAY)
    )
    assert_rows_equal(
        compare_reports(spark, output, previous_day, DAY).select("site_no"),
        [(f"{n}",) for n in range(1, in_force)],
    )

    with pytest.raises(Exception, match="disk full"):
        publish_report(towers(spark, 9, "raise_error('disk full')"), output, DAY)
    assert_published(spark, f"{output}/report/as_of={DAY}", in_force)
    assert len(list(tmp_path.glob("_replaced/report/*/*"))) == (in_force == 5)


def test_recovery_restores_crashed_partition_but_not_manually_removed_one(
    spark, tmp_path, monkeypatch
):
    output = str(tmp_path)
    removed_day = date(2024, 5, 31)
    for day in (removed_day, removed_day, DAY):
        publish(towers(spark, 3), output, "table", day)
    (tmp_path / f"table/as_of={removed_day}").rename(tmp_path / "withdrawn")
    simulate_crash_after_renames(
        1, monkeypatch, lambda: publish(towers(spark, 5), output, "table", DAY)
    )
    recover_daily_partitions(spark, output, "table")
    assert list_published_days(spark, output, "table") == {DAY}
    assert_published(spark, f"{output}/table/as_of={DAY}", 3)


def test_replayed_commit_replaces_version_only_after_write_completes(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.commit(towers(spark, 3), 0)
    with pytest.raises(Exception, match="disk full"):
        table.commit(towers(spark, 40, "if(id = 39, raise_error('disk full'), id)"), 0)
    assert_rows_equal(table.read().select("vacant_months"), [(0,), (1,), (2,)])
    table.commit(towers(spark, 2), 0)
    assert_rows_equal(table.read().select("vacant_months"), [(0,), (1,)])
    assert_published(spark, f"{tmp_path}/_replaced/version=0/1", 3)
