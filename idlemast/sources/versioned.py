"""Versioned Parquet tables for jobs that must recover from an interruption at any point.

Each version is a subfolder, ``version=<n>``, that becomes visible only once its write completes. Committing an existing
version overwrites it, which makes batch replay idempotent: the previous write stays visible until the new one is
complete, and is then archived under ``_replaced``. Each table supports only one writer at a time.

Every file is sorted by a hash bucket of the table's lookup columns and written in small pages. To look up a few keys,
a reader filters on their buckets, and Parquet's page index skips the remaining pages.
"""

import logging
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idlemast.operators.keyed import first_per_group
from idlemast.sources import folders
from idlemast.sources.outputs import staged

log = logging.getLogger(__name__)

DELETED_COLUMN = "_deleted"

_BUCKET_COLUMN = "_bucket"
_NUM_BUCKETS = 4096
# A batch that touches more buckets would hit nearly every page, so a bucket filter would only slow the scan.
_FEW_BUCKETS_THRESHOLD = 512
_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


class AppendTable:
    """An append-only table whose contents are the union of all its versions.

    Every ``compact_every`` versions are also compacted into a ``span``, and spans are compacted recursively in the
    same way. The number of folders that a reader opens therefore grows logarithmically with the number of versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookup_by: Sequence[str] = (),
        compact_every: int = 32,
    ) -> None:
        self.spark = spark
        self.path = path
        self.lookup_by = list(lookup_by)
        self.compact_every = compact_every
        # Cached after a write to avoid file system calls in every batch. This is safe because there is a single writer.
        self._written_versions: list[int] | None = None
        self._written_schema: StructType | None = None

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions in ascending order, optionally only those below ``before``."""
        return _filter_below(self._written_versions or self._listed("version"), before)

    def next_version(self) -> int:
        """Return the default version number for the next commit."""
        return max(self.versions(), default=-1) + 1

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the given version, or the next one by default, and return the version number."""
        version = self.next_version() if version is None else version
        committed_versions, self._written_versions = self.versions(), None
        self._write(df, f"version={version}")
        log.info("Wrote version %d of %s", version, self.path)
        self._written_versions = sorted({*committed_versions, version})
        if len(version_history := self.versions(version + 1)) % self.compact_every == 0:
            self._compact(version_history)
        return version

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        If ``near`` is given, rows whose ``lookup_by`` values don't occur in it may be pruned.
        """
        versions = self._required(self.versions(before))
        spans = set(folders.list_complete_partitions(self.spark, self.path, "span"))
        subfolders = []
        while versions:
            available_widths = [
                width
                for width in self._widths(versions)
                if f"{versions[-width]}-{versions[-1]}" in spans
            ]
            subfolders.append(
                f"span={versions[-available_widths[-1]]}-{versions[-1]}"
                if available_widths
                else f"version={versions[-1]}"
            )
            del versions[-max(available_widths, default=1) :]
        return self._scan(subfolders, self._among(near))

    def changes(self, versions: Sequence[int]) -> DataFrame:
        """Return the rows written by the given versions."""
        return self._scan(
            [f"version={version}" for version in self._required(versions)]
        )

    def _compact(self, versions: list[int]) -> None:
        subfolders = [
            f"version={version}" for version in versions[-self.compact_every :]
        ]
        for width in self._widths(versions):
            span_versions, step = versions[-width:], width // self.compact_every
            if step > 1:
                subfolders = [
                    f"span={first}-{last}"
                    for first, last in zip(
                        span_versions[::step], span_versions[step - 1 :: step]
                    )
                ]
            if all(
                folders.is_complete(self.spark, f"{self.path}/{subfolder}")
                for subfolder in subfolders
            ):
                self._write(
                    self._scan(subfolders),
                    f"span={span_versions[0]}-{span_versions[-1]}",
                )

    def _widths(self, versions: list[int]) -> list[int]:
        """Return the sizes of the spans that end at the last of ``versions``, in ascending order."""
        powers = [
            self.compact_every**level for level in range(1, len(versions).bit_length())
        ]
        return [width for width in powers if len(versions) % width == 0]

    def _write(self, df: DataFrame, subfolder: str) -> None:
        if self.lookup_by:
            df = df.withColumn(_BUCKET_COLUMN, self._bucket()).sortWithinPartitions(
                _BUCKET_COLUMN
            )
        is_overwrite = folders.exists(self.spark, target := f"{self.path}/{subfolder}")
        with (
            staged(self.spark, self.path, subfolder)
            if is_overwrite
            else nullcontext(target)
        ) as write_path:
            df.write.options(**_WRITE_OPTIONS).parquet(write_path)
        self._written_schema = df.schema

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(*[F.col(name).cast("string") for name in self.lookup_by]),
            F.lit(_NUM_BUCKETS),
        )

    def _among(self, near: DataFrame | None) -> str:
        """Build a bucket predicate that keeps every row whose lookup key occurs in ``near``."""
        if near is None:
            return "true"
        buckets = [
            bucket for (bucket,) in near.select(self._bucket()).distinct().collect()
        ]
        return (
            f"{_BUCKET_COLUMN} IN ({', '.join(map(str, buckets or [-1]))})"
            if len(buckets) <= _FEW_BUCKETS_THRESHOLD
            else "true"
        )

    def _scan(
        self, subfolders: Sequence[str], bucket_filter: str = "true"
    ) -> DataFrame:
        reader = (
            self.spark.read.schema(self._written_schema)
            if self._written_schema
            else self.spark.read
        )
        return (
            reader.parquet(*[f"{self.path}/{subfolder}" for subfolder in subfolders])
            .filter(bucket_filter)
            .drop(_BUCKET_COLUMN)
        )

    def _required(self, versions: Sequence[int]) -> list[int]:
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return list(versions)

    def _listed(self, partition_column: str) -> list[int]:
        return sorted(
            map(
                int,
                folders.list_complete_partitions(
                    self.spark, self.path, partition_column
                ),
            )
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Each version stores only its upserts, so small changes are cheap.

    A row whose ``_deleted`` column is true is a tombstone for its key. A full snapshot is written every
    ``snapshot_every`` versions, which bounds the number of versions that a reader has to merge. The lookup columns
    default to the keys; any other lookup columns must be immutable for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        lookup_by: Sequence[str] = (),
        snapshot_every: int = 32,
    ) -> None:
        super().__init__(spark, path, lookup_by or keys, snapshot_every)
        self.keys = list(keys)

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Upsert ``df``, which must have at most one row per key, and return the version number."""
        version = self.next_version() if version is None else version
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        return super().commit(
            df.withColumns(
                {DELETED_COLUMN: is_deleted, "_version": F.lit(version).cast("bigint")}
            ),
            version,
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the non-deleted rows, either as of now or prior to version ``before``."""
        return (
            self.read_with_deleted(before, near)
            .filter(f"NOT {DELETED_COLUMN}")
            .drop(DELETED_COLUMN)
        )

    def read_with_deleted(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row for each key, including tombstones."""
        return self._merged(before, self._among(near)).drop("_version")

    def _compact(self, versions: list[int]) -> None:
        if versions[-1] not in self._listed("snapshot"):
            self._write(self._merged(versions[-1] + 1), f"snapshot={versions[-1]}")

    def _merged(self, before: int | None, bucket_filter: str = "true") -> DataFrame:
        versions = self._required(self.versions(before))
        snapshots = _filter_below(self._listed("snapshot"), before)
        base_version = snapshots[-1] if snapshots else versions[0]
        base_df = self._scan(
            [f"snapshot={base_version}" if snapshots else f"version={base_version}"],
            bucket_filter,
        )
        if not (
            delta_folders := [
                f"version={version}" for version in versions if version > base_version
            ]
        ):
            return base_df
        # An anti join avoids shuffling the large base as long as the deltas are small enough to broadcast.
        delta_df = self._scan(delta_folders, bucket_filter)
        latest_df = (
            first_per_group(delta_df, self.keys, [F.desc("_version")])
            if len(delta_folders) > 1
            else delta_df
        )
        return latest_df.unionByName(base_df.join(delta_df, self.keys, "left_anti"))


def get_or_create_table(
    df: DataFrame, path: str, lookup_by: Sequence[str] = ()
) -> AppendTable:
    """Return the table at ``path``, initializing it from ``df`` only if it has no versions yet."""
    table = AppendTable(df.sparkSession, path, lookup_by)
    if not table.versions():
        table.commit(df, 0)
    return table


def _filter_below(numbers: list[int], limit: int | None) -> list[int]:
    return [number for number in numbers if limit is None or number < limit]
