"""Publish date-partitioned results to an output folder.

Each result is stored in its own partition, ``<name>/as_of=<date>``. It is written to a hidden staging directory and
moved into place only once complete, so a failed rerun leaves the previous result intact. A successful rerun archives
the previous result under ``_replaced``, which readers ignore. Published data is never deleted.

During the swap, the previous result is kept under ``_replacing``. Anything left there comes from a run that was killed
mid-swap: readers fall back to it, and the next run restores it. Each output supports only one writer at a time.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from idlemast.rules import Rules
from idlemast.sources import folders

log = logging.getLogger(__name__)

_REPLACING, _REPLACED = "_replacing", "_replaced"


def request_stamp(as_of: date) -> str:
    """Format the date as yyyyMMdd for the name of a proximity request."""
    return f"{as_of:%Y%m%d}"


def format_display_date(as_of: date) -> str:
    """Format the date as MM-dd-yy for the name of a display report."""
    return f"{as_of:%m-%d-%y}"


@contextmanager
def staged(spark: SparkSession, output_dir: str, name: str) -> Iterator[str]:
    """Yield a staging path for the output ``name``, and commit it if the block exits without an error."""
    parent, _, basename = name.rpartition("/")
    with staged_parts(spark, output_dir, parent, [basename]) as staging_path:
        yield f"{staging_path}/{basename}"


@contextmanager
def staged_parts(
    spark: SparkSession, output_dir: str, name: str, parts: Sequence[str]
) -> Iterator[str]:
    """Like ``staged``, for one write that replaces several subfolders of ``name``. Unwritten parts are committed empty."""
    for part in parts:
        _finalize_replacement(spark, output_dir, f"{name}/{part}")
    staging_dir = folders.ScratchDir(spark, output_dir, "_staging")
    try:
        yield staging_dir.path
        for part in parts:
            folders.mark_complete(spark, f"{staging_dir.path}/{part}")
            _commit_output(
                spark, f"{staging_dir.path}/{part}", output_dir, f"{name}/{part}"
            )
    finally:
        staging_dir.remove()


def publish(df: DataFrame, output_dir: str, name: str, as_of: date) -> DataFrame:
    """Write ``df`` as Parquet to ``<name>/as_of=<date>`` and return a DataFrame that reads the published data."""
    with staged(df.sparkSession, output_dir, f"{name}/as_of={as_of}") as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(
        f"{output_dir}/{name}/as_of={as_of}"
    )


def quarantine(df: DataFrame, output_dir: str, name: str, as_of: date) -> DataFrame:
    """Publish rows that need manual correction to ``quarantine/<name>``."""
    return publish(df, output_dir, f"quarantine/{name}", as_of)


def require_same_rules(spark: SparkSession, folder: str, rules: Rules) -> None:
    """Record the rules of an incremental result on the first run, and raise if a later run uses different rules."""
    stored_rules = folders.read_metadata_file(spark, f"{folder}/_rules")
    if not stored_rules:
        folders.write_metadata_file(spark, f"{folder}/_rules", repr(rules))
    elif stored_rules != repr(rules):
        raise ValueError(
            f"{folder} was made under other rules, so choose a new output folder. They were {stored_rules}."
        )


def list_published_days(spark: SparkSession, output_dir: str, name: str) -> set[date]:
    """Return the dates for which the result ``name`` has a complete partition."""
    return set(
        map(
            date.fromisoformat,
            folders.list_complete_partitions(spark, f"{output_dir}/{name}", "as_of"),
        )
    )


def recover_daily_partitions(spark: SparkSession, output_dir: str, name: str) -> None:
    """Recover every daily partition of the result ``name`` that a killed run left mid-swap."""
    for day in folders.list_complete_partitions(
        spark, f"{output_dir}/{_REPLACING}/{name}", "as_of"
    ):
        _finalize_replacement(spark, output_dir, f"{name}/as_of={day}")


def find_published_path(spark: SparkSession, output_dir: str, name: str) -> str | None:
    """Return the path of the complete output ``name``, or None if unpublished. Read-only, so safe for any reader."""
    candidate_paths = f"{output_dir}/{name}", f"{output_dir}/{_REPLACING}/{name}"
    return next(
        (path for path in candidate_paths if folders.is_complete(spark, path)), None
    )


def _commit_output(
    spark: SparkSession, staging_path: str, output_dir: str, name: str
) -> None:
    target = f"{output_dir}/{name}"
    if folders.exists(spark, target):
        folders.move(spark, target, f"{output_dir}/{_REPLACING}/{name}")
    try:
        folders.move(spark, staging_path, target)
    finally:
        _finalize_replacement(spark, output_dir, name)
    log.info("Wrote %s", target)


def _finalize_replacement(spark: SparkSession, output_dir: str, name: str) -> None:
    """Archive the backup under ``_replacing`` if its replacement was committed; otherwise restore it."""
    target = f"{output_dir}/{name}"
    backup = f"{output_dir}/{_REPLACING}/{name}"
    if folders.exists(spark, backup):
        candidate_paths = chain(
            [target],
            (f"{output_dir}/{_REPLACED}/{name}/{number}" for number in count(1)),
        )
        folders.move(
            spark,
            backup,
            next(path for path in candidate_paths if not folders.exists(spark, path)),
        )
