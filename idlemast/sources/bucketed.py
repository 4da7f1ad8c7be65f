"""Store daily results hash-bucketed by key, so that dates can be compared without a shuffle.

Spark only supports bucketing for catalog tables. Each directory therefore records its bucket count in a metadata file
and is registered as an external table for the duration of one read or write. Dropping that table deletes no files.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idlemast.sources import folders
from idlemast.workspace import get_parallelism

_BUCKET_METADATA_FILE = "_buckets"


def resolve_bucket_count(spark: SparkSession, output_dir: str) -> int:
    """Return the bucket count for all dates in an output directory. The first run sets it from cluster parallelism."""
    if not folders.read_metadata_file(spark, f"{output_dir}/{_BUCKET_METADATA_FILE}"):
        write_bucket_metadata(spark, output_dir, get_parallelism(spark))
    return int(
        folders.read_metadata_file(spark, f"{output_dir}/{_BUCKET_METADATA_FILE}")
    )


def write_bucket_metadata(spark: SparkSession, folder: str, num_buckets: int) -> None:
    """Write a directory's bucket count to its metadata file."""
    folders.write_metadata_file(
        spark, f"{folder}/{_BUCKET_METADATA_FILE}", str(num_buckets)
    )


def write_bucketed(
    df: DataFrame,
    folder: str,
    key: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a new directory of Parquet files, one per bucket and partition, each sorted by the key."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, key)
        .write.format("parquet")
        .option("path", folders.qualify_path(spark, folder))
    )
    with _temporary_table(spark) as table_name:
        writer.partitionBy(*partition_by).bucketBy(num_buckets, key).sortBy(
            key
        ).saveAsTable(table_name)
    write_bucket_metadata(spark, folder, num_buckets)


@contextmanager
def bucketed_days(
    spark: SparkSession, days: Mapping[date, str], columns: str, key: str
) -> Iterator[DataFrame]:
    """Yield the given ``columns`` of each date's directory as one temporary table partitioned by ``as_of``.

    Joins and windows on the key avoid a shuffle if all directories have the same bucket count. Otherwise Spark adds one.
    """
    bucket_counts = {
        folders.read_metadata_file(spark, f"{folder}/{_BUCKET_METADATA_FILE}")
        for folder in days.values()
    }
    bucket_spec = (
        f"CLUSTERED BY ({key}) INTO {int(*bucket_counts)} BUCKETS"
        if len(bucket_counts) == 1 and all(bucket_counts)
        else ""
    )
    locations = {
        day: _sql_string_literal(folders.qualify_path(spark, folder))
        for day, folder in days.items()
    }
    partition_specs = " ".join(
        f"PARTITION (as_of = '{day}') LOCATION {location}"
        for day, location in locations.items()
    )
    with _temporary_table(spark) as table_name:
        table_ddl = f"({columns}, as_of date) USING parquet PARTITIONED BY (as_of) {bucket_spec}"
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} LOCATION {locations[min(days)]}"
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}")
        yield spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.idlemast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
