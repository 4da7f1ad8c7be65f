"""List and read raw files on the executors with PyArrow, so that no single node holds the full list of paths."""

import io
import re
import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.sources import folders
from idlemast.workspace import materialize, get_parallelism

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, file_size bigint, modified_millis bigint"
)
_ENTRY_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "file_size": pa.int64(),
        "modified_millis": pa.int64(),
    }
)
# Matches the file names that Spark's built-in readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"\A(\.|_[^=]*\Z)|\._COPYING_\Z")


class StorageClient:
    """A per-task client that resolves Spark-style paths and caches file system connections."""

    def __init__(self) -> None:
        self._opened: dict[tuple[str, str], tuple[FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[FileSystem, str]:
        """Resolve ``path`` to a PyArrow file system and the path within it."""
        scheme, authority, uri_path = re.fullmatch(
            r"(?s)(\w+):(?://([^/]*))?(.*)", path
        ).groups("")
        if (scheme, authority) not in self._opened:
            root = f"{scheme.replace('s3a', 's3')}://{quote(authority, ':@')}/"
            self._opened[scheme, authority] = FileSystem.from_uri(root)
        file_system, prefix = self._opened[scheme, authority]
        return file_system, prefix.rstrip("/") + uri_path

    def open(self, path: str) -> io.BufferedReader:
        """Open the file as a seekable stream."""
        file_system, fs_path = self.locate(path)
        return io.BufferedReader(file_system.open_input_file(fs_path), 2**16)

    def read(self, path: str) -> bytes:
        """Read the entire file."""
        file_system, fs_path = self.locate(path)
        with file_system.open_input_file(fs_path) as file:
            return file.read()

    def entries(self, path: str) -> Iterator[tuple[str, bool, int, int]]:
        """Yield the non-hidden entries of a folder, or the file's own entry if ``path`` is a file."""
        file_system, fs_path = self.locate(path)
        if (path_info := file_system.get_file_info(fs_path)).is_file:
            listing = [(path, path_info)]
        else:
            children = file_system.get_file_info(FileSelector(fs_path))
            listing = [
                (f"{path}/{child.base_name}", child)
                for child in children
                if not _HIDDEN_FILE_PATTERN.search(child.base_name)
            ]
        for entry_path, entry in listing:
            yield entry_path, entry.type == FileType.Directory, entry.size, (
                entry.mtime_ns or 0
            ) // 10**6


def is_reachable(spark: SparkSession, path: str) -> bool:
    """Return whether PyArrow supports the path's file system, such as local or shared disks, HDFS, S3 or GCS."""
    try:
        StorageClient().locate(folders.qualify_path(spark, path))
    except (pa.ArrowException, OSError):
        return False
    return True


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the ``path``, ``file_size`` and ``modified`` time of all files under ``root``, even empty ones.

    Each directory level is listed in parallel across tasks and materialized. Hidden files are skipped, as in Spark.
    """
    if not folders.exists(spark, root):
        raise FileNotFoundError(f"There is nothing at {root}.")
    pending_dirs = spark.range(0, 1, 1, 1).select(
        F.lit(folders.qualify_path(spark, root)).alias("path")
    )
    levels = []
    while not levels or not levels[-1].filter("is_folder").isEmpty():
        levels.append(
            materialize(pending_dirs.mapInArrow(_list_folders, _ENTRY_SCHEMA))
        )
        pending_dirs = (
            levels[-1]
            .filter("is_folder")
            .select("path")
            .repartition(get_parallelism(spark), "path")
        )
    files = reduce(DataFrame.union, levels).filter("NOT is_folder")
    return files.selectExpr(
        "path", "file_size", "timestamp_millis(modified_millis) AS modified"
    )


def _list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    client = StorageClient()
    entries = (
        entry
        for batch in batches
        for path in batch["path"].tolist()
        for entry in client.entries(path)
    )
    for chunk in batched(entries, 10_000):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_ARROW_TYPE))
