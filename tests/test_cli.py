"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from idlemast import catalog, cli
from tests.comparing import assert_rows_equal
from tests.portfolios import write_tables
from tests.worked_example import TABLES


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_passes_options_to_job(spark, tmp_path):
    options = [
        "--output-dir",
        f"{tmp_path}/out",
        "--as-of",
        "2024-09-20",
        "--lease-pick",
        "first",
    ]
    cli.main(
        [
            "vacancy_report",
            write_tables(tmp_path / "in", TABLES),
            *options,
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    for output_dir in ("out/report/as_of=2024-09-20", "saved"):
        multi_lease_site_df = spark.read.parquet(f"{tmp_path}/{output_dir}").filter(
            "site_no = 'T02'"
        )
        assert_rows_equal(
            multi_lease_site_df.select("vacant_since"), [(date(2018, 3, 31),)]
        )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(catalog.jobs()) <= set(capsys.readouterr().out.split())


def test_exits_with_error_naming_missing_column(tmp_path, capsys):
    input_dir = write_tables(tmp_path, TABLES)
    pq.write_table(
        pq.read_table(f"{input_dir}/sites.parquet").drop("othvr_date"),
        f"{input_dir}/sites.parquet",
    )
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["vacant_sites", input_dir])
    assert (
        exc_info.value.code == 1 and "sites lacks othvr_date" in capsys.readouterr().err
    )
