"""Split text files into line-aligned byte ranges, so that a file of any size can be distributed across tasks.

The range at ``start`` contains the lines that begin within ``RANGE_BYTES`` of that offset. Boundaries can be found
without reading the preceding data, and never fall inside a multi-byte character, a CRLF or a doubled quote.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.sources.storage import StorageClient
from idlemast.workspace import get_parallelism

RANGE_BYTES = 2**20
RANGE_KEY_COLUMNS = ["file_id", "start"]

# Number of bytes to search for a line ending before falling back to the rest of the file.
_PROBE_BYTES = 2**16
_BATCH_BYTES = 2**23
_HAS_LINES_SQL = "start = 0 OR length(bytes) > 0"


class ByteRanges:
    """Byte ranges of files described by ``file_id`` and either ``file_bytes`` or ``path`` and ``file_size``.

    Every file has a range at offset 0, and all other ranges are non-empty. Files given by path are read lazily, one
    range at a time, by the task that needs them. ``carry`` lists additional columns to pass through.
    """

    def __init__(self, files_df: DataFrame, carry: Sequence[str] = ()) -> None:
        self._is_loose = "file_bytes" not in files_df.columns
        self._step = RANGE_BYTES
        size_sql = "file_size" if self._is_loose else "length(file_bytes)"
        start_offsets = F.expr(
            f"explode(sequence(0L, greatest({size_sql} - 1, 0), {self._step}))"
        )
        start_sql = f"if(start = 0, 0, {_line_start_sql('start')})"
        end_sql = _line_start_sql(f"(start + {self._step})")
        content_sql = (
            "path"
            if self._is_loose
            else f"substr(file_bytes, {start_sql} + 1, {end_sql} - {start_sql}) AS bytes"
        )
        ranges_df = (
            files_df.filter("file_id IS NOT NULL")
            .withColumn("start", start_offsets)
            .selectExpr(*RANGE_KEY_COLUMNS, *carry, content_sql)
        )
        if self._is_loose:
            # Set the partition count explicitly: AQE sees only the paths and would coalesce all reads into one task.
            self._ranges = ranges_df.repartition(
                get_parallelism(files_df.sparkSession), *RANGE_KEY_COLUMNS
            )
        else:
            self._ranges = ranges_df.filter(_HAS_LINES_SQL).repartition(
                *RANGE_KEY_COLUMNS
            )

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the ``bytes`` of all ranges, or only of those in ``wanted``, joined with its other columns."""
        ranges_df = (
            self._ranges
            if wanted is None
            else self._ranges.join(wanted.hint("shuffle_hash"), RANGE_KEY_COLUMNS)
        )
        return (
            _load_range_bytes(ranges_df, self._step).filter(_HAS_LINES_SQL)
            if self._is_loose
            else ranges_df
        )


def _line_start_sql(offset: str) -> str:
    """Build a SQL expression for the start of the first line at or after a positive offset."""

    def bytes_to_newline_sql(substr_args: str) -> str:
        return rf"octet_length(substring_index(string(substr(file_bytes, {substr_args})), '\n', 1))"

    probe_sql = bytes_to_newline_sql(f"{offset}, {_PROBE_BYTES}")
    return f"({offset} + if({probe_sql} < {_PROBE_BYTES}, {probe_sql}, {bytes_to_newline_sql(offset)}))"


def _load_range_bytes(ranges_df: DataFrame, range_size: int) -> DataFrame:
    def read_range(storage: StorageClient, path: str, start: int) -> bytes:
        with storage.open(path) as stream:
            stream.seek(max(start - 1, 0))
            block = (
                stream.read(range_size + 1).partition(b"\n")[2]
                if start
                else stream.read(range_size)
            )
            return (
                block + stream.readline() if block[-1:] not in (b"", b"\n") else block
            )

    def load_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = StorageClient()
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for rows_read, location in enumerate(
                zip(batch["path"].tolist(), batch["start"].tolist()), 1
            ):
                buffer.append(read_range(storage, *location))
                buffered_bytes += len(buffer[-1])
                if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                    yield batch[rows_read - len(buffer) : rows_read].append_column(
                        "bytes", pa.array(buffer, pa.binary())
                    )
                    buffer, buffered_bytes = [], 0

    return ranges_df.mapInArrow(
        load_batches, f"{ranges_df.schema.toNullable().toDDL()}, bytes binary"
    ).drop("path")
