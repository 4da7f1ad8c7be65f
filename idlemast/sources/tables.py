"""Read a portfolio's typed tables, each stored as a file or directory named ``<table>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

_BATCH_BYTES_PER_CORE = 512 * 2**20


def _lazy_table(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """Exposes the tables under ``data_dir`` as attributes, each loaded lazily on first access."""

    sites = _lazy_table("sites")
    leases = _lazy_table("leases")
    deals = _lazy_table("deals")
    needs = _lazy_table("needs")
    decom = _lazy_table("decom")
    decom_costs = _lazy_table("decom_costs")
    financials = _lazy_table("financials")
    neighbors = _lazy_table("neighbors")
    structures = _lazy_table("structures")
    past_sites = _lazy_table("past_sites")
    past_leases = _lazy_table("past_leases")
    lease_updates = _lazy_table("lease_updates")

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self._spark.read.parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Stream the table's existing and newly added files, in micro-batches sized to the cluster."""
        batch_bytes = (
            _BATCH_BYTES_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        reader = self._spark.readStream.schema(self.read(name).schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The file stream source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self._data_dir}/{{{name}.parquet}}")
