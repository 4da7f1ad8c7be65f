"""Read the landing area, where exports arrive in download folders, and select the files to report on."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from idlemast.sources import folders, storage
from idlemast.sources.export_kinds import (
    DEALS,
    DECOM,
    FINANCIALS,
    LEASES,
    NEEDS,
    NEIGHBORS,
    SITES,
)
from idlemast.sources.tables import Tables

_FILE_TABLE = "export_files"
_DATED_KINDS = (SITES, LEASES, DEALS, DECOM)
_NUMBERED_KINDS = (FINANCIALS, NEIGHBORS, NEEDS)
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SELECTED_EXPORT_COLUMNS = ("folder", "kind", "best.file_id", "best.file_name")
_IS_FALLBACK_EXPR = "best.is_current IS FALSE AS is_fallback"


def read_landing(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the landing area as a batch or streaming DataFrame with one row per file.

    ``landing_dir`` contains either the table ``export_files.parquet``, which includes ``file_bytes``, or raw files
    laid out as ``<account>/<folder>/<file>``. Raw files are listed on the executors and have ``path`` and ``file_size``
    columns instead, so a job reads only the files it opens. If PyArrow doesn't support the file system, Spark lists
    and reads them. A stream of raw files omits empty files; use ``find_empty_downloads`` to get those.
    """
    tables = Tables(spark, landing_dir)
    if folders.exists(spark, tables.path(_FILE_TABLE)):
        return tables.stream(_FILE_TABLE) if streaming else tables.read(_FILE_TABLE)
    if storage.is_reachable(spark, landing_dir):
        listing = (
            _scan(spark.readStream, landing_dir)
            if streaming
            else storage.list_files(spark, landing_dir)
        )
        return _to_file_table(listing, "path", "file_size")
    scan_df = _scan(spark.readStream if streaming else spark.read, landing_dir)
    return _to_file_table(
        scan_df if streaming else _with_empty_files(scan_df), "file_bytes", "file_size"
    )


def find_empty_downloads(spark: SparkSession, landing_dir: str) -> DataFrame | None:
    """Return the current zero-byte raw files, or None for a file table, which already includes them."""
    is_table = folders.exists(spark, Tables(spark, landing_dir).path(_FILE_TABLE))
    return (
        None if is_table else read_landing(spark, landing_dir).filter("file_size = 0")
    )


def _scan(reader: DataFrameReader | DataStreamReader, landing_dir: str) -> DataFrame:
    scan_df = (
        reader.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    return scan_df.toDF("path", "modified", "file_size", "file_bytes")


def _with_empty_files(scan_df: DataFrame) -> DataFrame:
    """Add the zero-byte files that Spark skips, so that a failed download isn't mistaken for a missing one."""
    empty_files = folders.listed_files(scan_df).join(
        scan_df.select("path"), "path", "left_anti"
    )
    return scan_df.union(empty_files.selectExpr("path", "timestamp(NULL)", "0L", "X''"))


def _to_file_table(listing: DataFrame, *content_columns: str) -> DataFrame:
    return listing.selectExpr(
        "xxhash64(path) AS file_id",
        "split_part(path, '/', -3) || '/' || split_part(path, '/', -2) AS folder",
        "split_part(path, '/', -3) AS account",
        "split_part(path, '/', -1) AS file_name",
        "CAST(modified AS timestamp_ntz) AS modified_at",
        *content_columns,
    )


def dated_snapshot(
    files: DataFrame, day: date, fallback_day: date | None = None
) -> DataFrame:
    """Select the export whose name contains ``day`` for each folder and dated kind. Ties go to the greatest file name.

    If there is none, use the export for ``fallback_day`` and flag it ``is_fallback``. If that is also missing, the
    file columns are null. Files whose name contains a different account are never selected.
    """
    return _select_best_per_kind(
        files, _dated_candidates(day, fallback_day)
    ).selectExpr(*_SELECTED_EXPORT_COLUMNS, _IS_FALLBACK_EXPR)


def latest_snapshot(files: DataFrame) -> DataFrame:
    """Select the highest-numbered download for each folder and undated kind, ranking ``(10)`` above ``(9)``."""
    return _select_best_per_kind(files, _numbered_candidates()).selectExpr(
        *_SELECTED_EXPORT_COLUMNS, "best.version", "candidates"
    )


def select_exports(
    files: DataFrame, day: date, fallback_day: date | None = None
) -> DataFrame:
    """Select the seven input files for each folder's report. Only file names are read, never file contents."""
    candidates = _dated_candidates(day, fallback_day) | _numbered_candidates()
    return _select_best_per_kind(files, candidates).selectExpr(
        *_SELECTED_EXPORT_COLUMNS, _IS_FALLBACK_EXPR
    )


def _dated_candidates(day: date, fallback_day: date | None) -> dict[str, Column]:
    file_name = F.col("file_name")
    current_prefixes = _name_prefixes(day)
    fallback_prefixes = _name_prefixes(fallback_day or day)
    candidates = {}
    for kind in _DATED_KINDS:
        is_current = file_name.startswith(current_prefixes[kind.name])
        is_match = file_name.rlike(kind.name_pattern) & (
            is_current | file_name.startswith(fallback_prefixes[kind.name])
        )
        candidates[kind.name] = _candidate_rank(is_match, is_current, version=F.lit(0))
    return candidates


def _numbered_candidates() -> dict[str, Column]:
    file_name = F.col("file_name")
    candidates = {}
    for kind in _NUMBERED_KINDS:
        version = F.zeroifnull(
            F.regexp_extract(file_name, kind.name_pattern, 1).try_cast("bigint")
        )
        candidates[kind.name] = _candidate_rank(
            file_name.rlike(kind.name_pattern), F.lit(True), version
        )
    return candidates


def _candidate_rank(is_match: Column, is_current: Column, version: Column) -> Column:
    """Return a sort key struct that is greater for preferred files and null for files that don't match."""
    return F.when(
        is_match,
        F.struct(
            is_current.alias("is_current"),
            version.alias("version"),
            "file_name",
            "file_id",
        ),
    )


def _name_prefixes(day: date) -> dict[str, Column]:
    """Return the file name prefix of each dated export kind for ``day``."""
    unpadded_date = f"{day.month}_{day.day}_{day.year}"
    return {
        SITES.name: F.expr(f"'Site_' || account || '_{day:%Y%m%d}'"),
        LEASES.name: F.expr(f"'Tenant_' || account || '_{day:%Y%m%d}'"),
        DEALS.name: F.lit(f"Leasing Project{unpadded_date}"),
        DECOM.name: F.lit(f"Project{unpadded_date}"),
    }


def _select_best_per_kind(
    files: DataFrame, candidates: Mapping[str, Column]
) -> DataFrame:
    """Return the top-ranked candidate and the candidate count per folder and kind, even if no file matches."""
    kind_aggregates = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.max(candidate).alias("best"),
            F.count(candidate).alias("candidates"),
        )
        for kind, candidate in candidates.items()
    ]
    return (
        files.groupBy("folder")
        .agg(F.array(*kind_aggregates).alias("choices"))
        .selectExpr("folder", "inline(choices)")
    )
