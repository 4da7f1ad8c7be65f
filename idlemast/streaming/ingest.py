"""Ingest exports as they arrive in the download folders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.sources import exports, landing
from idlemast.sources.export_kinds import KINDS, ExportKind
from idlemast.sources.versioned import AppendTable
from idlemast.streaming.base import StreamJob
from idlemast.workspace import run_concurrently


class ExportIngest(StreamJob):
    """Appends the typed rows of valid files to ``loaded/<kind>`` and records invalid files in ``rejected_exports``.

    Each file is read once. Its validation result is committed to ``ingested_files`` last, so any file listed there
    has been fully stored. A stream of raw files omits empty files, so each micro-batch checks ``landing_dir`` for
    new ones.
    """

    def __init__(self, spark: SparkSession, output_dir: str, landing_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.landing_dir = landing_dir
        self.loaded = {
            kind.name: AppendTable(spark, f"{output_dir}/loaded/{kind.name}")
            for kind in KINDS
        }
        self.rejected = AppendTable(spark, f"{output_dir}/rejected_exports")
        self.table = AppendTable(spark, f"{output_dir}/ingested_files")

    def apply(self, batch: DataFrame, version: int) -> None:
        if (
            empty_files := landing.find_empty_downloads(self.spark, self.landing_dir)
        ) is not None:
            if self.table.versions(before=version):
                empty_files = empty_files.join(
                    self.table.read(before=version), "file_id", "left_anti"
                )
            batch = batch.union(empty_files)
        decoded = exports.decode(batch, carry=["modified_at"], spark=self.spark)

        def commit_typed_rows(kind: ExportKind) -> None:
            self.loaded[kind.name].commit(
                exports.get_typed_rows(decoded, kind), version
            )

        commit_rejected_files = partial(
            self.rejected.commit, exports.rejected_files(decoded), version
        )
        run_concurrently(
            self.spark,
            commit_rejected_files,
            *[partial(commit_typed_rows, kind) for kind in KINDS],
        )
        self.table.commit(exports.get_validation_results(decoded), version)

    def result(self) -> DataFrame:
        """Return counts of loaded files, rejected files and loaded rows, and the latest valid file, per folder and kind."""
        files_by_folder_and_kind = self.table.read().groupBy("folder", "kind")
        return files_by_folder_and_kind.agg(
            F.expr("count_if(status = 'ok') AS files_loaded"),
            F.expr("count_if(status <> 'ok') AS files_rejected"),
            F.expr("coalesce(sum(data_rows), 0) AS rows_loaded"),
            F.expr(
                "max(if(status = 'ok', struct(modified_at, file_name), NULL)).file_name AS newest_file"
            ),
        )
