"""Publish reports and compare them later without reading the source exports.

Reports are bucketed by site number, so comparisons need no shuffle. The daily report must be globally sorted by
site number, so it stores a bucketed copy of the compared columns in the ``_by_site`` subdirectory.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.operators import changes
from idlemast.sources import folders
from idlemast.sources.bucketed import (
    resolve_bucket_count,
    bucketed_days,
    write_bucket_metadata,
    write_bucketed,
)
from idlemast.sources.outputs import find_published_path, publish, staged, staged_parts
from idlemast.workspace import resolve_output_dir, run_concurrently

REPORT = "report"
HISTORY = "vacancy_history"
CHANGES = "report_changes"

_BY_SITE_DIR = "_by_site"
_COMPARED_COLUMN_TYPES = {
    "site_no": "string",
    "vacancy_status": "string",
    "vacant_since": "date",
    "vacant_months": "bigint",
}


def publish_report(report: DataFrame, output_dir: str, as_of: date) -> DataFrame:
    """Write one day's materialized ``report`` sorted by site number, and return it read back from storage."""
    spark = report.sparkSession
    num_buckets = resolve_bucket_count(report.sparkSession, output_dir)
    with staged(spark, output_dir, f"{REPORT}/as_of={as_of}") as staging_dir:
        run_concurrently(
            spark,
            lambda: report.orderBy("site_no").write.parquet(staging_dir, mode="append"),
            lambda: write_bucketed(
                report.select(*_COMPARED_COLUMN_TYPES),
                f"{staging_dir}/{_BY_SITE_DIR}",
                "site_no",
                num_buckets,
            ),
        )
    return spark.read.schema(report.schema).parquet(
        f"{output_dir}/{REPORT}/as_of={as_of}"
    )


def publish_history(history: DataFrame, output_dir: str, days: Sequence[date]) -> None:
    """Write the given ``as_of`` partitions of ``history`` in one pass. A day with no rows gets an empty partition."""
    spark = history.sparkSession
    num_buckets = resolve_bucket_count(history.sparkSession, output_dir)
    with staged_parts(
        spark, output_dir, HISTORY, [f"as_of={day}" for day in days]
    ) as staging_dir:
        write_bucketed(
            history.filter(F.col("as_of").isin(*days)),
            staging_dir,
            "site_no",
            num_buckets,
            ["as_of"],
        )
        for day in days:
            write_bucket_metadata(spark, f"{staging_dir}/as_of={day}", num_buckets)


def compare_reports(
    spark: SparkSession,
    data_dir: str,
    older: date,
    newer: date,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the towers that were added or removed between two published reports.

    ``data_dir`` is the output directory of ``vacancy_report`` or ``report_backfill``. The job fails if either report
    is missing or incomplete. The diff is written to ``report_changes/previous_as_of=<older>/as_of=<newer>``.
    """
    if older >= newer:
        raise ValueError(
            f"The older report comes first, but {older} is not before {newer}."
        )
    output_path = resolve_output_dir(spark, output_dir, CHANGES)
    with open_published_reports(spark, data_dir, [older, newer]) as reports:
        previous, current = (
            reports.filter(F.col("as_of") == day).drop("as_of")
            for day in (older, newer)
        )
        published_diff = publish(
            changes.report_changes(previous, current),
            output_path,
            f"{CHANGES}/previous_as_of={older}",
            newer,
        )
    return published_diff.select(
        F.lit(newer).alias("as_of"), F.lit(older).alias("previous_as_of"), "*"
    )


def compare_report_series(
    spark: SparkSession, published_dir: str, days: Sequence[date]
) -> DataFrame:
    """Write the same diff as ``compare_reports`` for each pair of consecutive report dates, in a single pass."""
    partitions = [
        f"previous_as_of={older}/as_of={newer}"
        for older, newer in pairwise(sorted(days))
    ]
    with open_published_reports(spark, published_dir, days) as reports:
        diffs = changes.diff_report_series(reports, days)
        with staged_parts(spark, published_dir, CHANGES, partitions) as staging_dir:
            diffs.write.partitionBy("previous_as_of", "as_of").parquet(staging_dir)
    reader = spark.read.schema(diffs.schema).option("basePath", published_dir)
    return reader.parquet(
        *[f"{published_dir}/{CHANGES}/{partition}" for partition in partitions]
    ).select(*diffs.columns)


def open_published_reports(
    spark: SparkSession, published_dir: str, days: Sequence[date]
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields the given reports' compared columns and ``as_of`` as one DataFrame."""
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _COMPARED_COLUMN_TYPES.items()
    )
    return bucketed_days(
        spark,
        {day: _find_report_folder(spark, published_dir, day) for day in days},
        schema_ddl,
        "site_no",
    )


def _find_report_folder(spark: SparkSession, published_dir: str, day: date) -> str:
    for name in (REPORT, HISTORY):
        if folder := find_published_path(spark, published_dir, f"{name}/as_of={day}"):
            return (
                f"{folder}/{_BY_SITE_DIR}"
                if folders.exists(spark, f"{folder}/{_BY_SITE_DIR}")
                else folder
            )
    raise FileNotFoundError(f"{published_dir} holds no finished report of {day}.")
