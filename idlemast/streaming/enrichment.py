"""Streaming jobs that maintain the report's per-tower summaries of deals, projects and nearby structures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.functions.geo import COORDINATE_COLUMNS
from idlemast.operators import enrich, proximity
from idlemast.operators.keyed import drop_null_keys
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.schemas import DECOM_COLUMNS
from idlemast.sources.versioned import KeyedTable, get_or_create_table
from idlemast.streaming.base import StreamJob
from idlemast.workspace import materialize


class OpenDeals(StreamJob):
    """Maintains each tower's open-deal count, carrier flags and oldest open deal in the ``open_deals`` table."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, output_dir)
        self.rules = rules
        self.table = KeyedTable(spark, f"{output_dir}/open_deals", ["site_no"])

    def transform(self, stream: DataFrame) -> DataFrame:
        deals = drop_null_keys(enrich.open_deals(stream, self.rules), "site_no")
        oldest_opened_at = F.min("opened_at").alias("oldest_opened_at")
        return deals.groupBy("site_no").agg(
            *enrich.deal_aggregates(self.rules), oldest_opened_at
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.table.commit(batch, version)


class LatestDecom(StreamJob):
    """Maintains each tower's latest decommissioning project and project count in the ``latest_decom`` table."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = KeyedTable(spark, f"{output_dir}/latest_decom", ["site_no"])

    def transform(self, stream: DataFrame) -> DataFrame:
        # Null dates sort first within a struct, and the bitwise NOT breaks ties in favor of the lowest src_order.
        project_struct = f"struct(src_order, created_at, {', '.join(DECOM_COLUMNS)})"
        latest_project = F.expr(
            f"max_by({project_struct}, struct(created_at, ~src_order)) AS newest"
        )
        projects_by_site = drop_null_keys(
            enrich.parse_project_dates(stream), "site_no"
        ).groupBy("site_no")
        return projects_by_site.agg(
            latest_project, F.count("*").alias("projects")
        ).select("site_no", "newest.*", "projects")

    def side_outputs(self, stream: DataFrame) -> dict[str, DataFrame]:
        return {"quarantine/streamed_decom": enrich.find_invalid_project_dates(stream)}

    def apply(self, batch: DataFrame, version: int) -> None:
        self.table.commit(batch, version)


class NearestCarriers(StreamJob):
    """Maintains each major carrier's nearest structure for a fixed set of towers in the ``nearest_carriers`` table.

    Each micro-batch of listings runs through the batch proximity search, including its handling of dense locations.
    The results are then merged with the stored rows of the affected towers.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        towers: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, output_dir)
        self.rules = rules
        self.towers = get_or_create_table(
            towers.select("site_no", *COORDINATE_COLUMNS),
            f"{output_dir}/searched_towers",
        ).read()
        self.table = KeyedTable(
            spark, f"{output_dir}/nearest_carriers", ["site_no", "owner"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return proximity.filter_carrier_structures(stream, self.rules)

    def apply(self, batch: DataFrame, version: int) -> None:
        nearest_df = proximity.find_nearest_carrier_structures(
            self.towers, materialize(batch, self.spark), self.rules
        )
        if self.table.versions(before=version):
            nearest_df = materialize(nearest_df)
            existing_df = self.table.read(before=version, near=nearest_df).join(
                nearest_df, self.table.keys, "left_semi"
            )
            nearest_df = proximity.merge_nearest_structures(
                nearest_df.unionByName(existing_df)
            )
        self.table.commit(nearest_df, version)
