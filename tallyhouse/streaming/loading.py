"""Append-only streaming jobs that load landing lines into the raw table and enrich sales rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tallyhouse.plans.ingest.loading import RawLoader
from tallyhouse.plans.ingest.parsing import STANDARD_DIALECT, Dialect
from tallyhouse.schema import SALES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import StreamJob, batch_partitioned_table

ENRICHED_SALES = batch_partitioned_table(
    "normalized",
    "enriched_sales",
    {**SALES, "stored_region": "string", "list_price": "double"},
)


class LandingLoad(StreamJob):
    """Loads incoming lines into the same raw table and quarantine as the batch load."""

    name = "landing_load"

    def __init__(self, warehouse: Warehouse, dialect: Dialect = STANDARD_DIALECT):
        super().__init__(warehouse)
        self.loader = RawLoader(warehouse, dialect)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.loader.load(batch_df, label=f"{self.name}-{batch_no}")

    def result(self) -> DataFrame:
        return self.loader.sales()


class EnrichmentJob(StreamJob):
    """Drops exact duplicates and enriches each row with its stored region and list price.

    Duplicate lookup keys resolve to the minimum region per country and maximum price per item.
    """

    name = "enrichment"
    tables = (ENRICHED_SALES,)

    def __init__(self, warehouse: Warehouse, country: DataFrame, product: DataFrame):
        super().__init__(warehouse)
        self._regions = country.groupBy("country").agg(
            F.min("region").alias("stored_region")
        )
        self._prices = product.groupBy("item_type").agg(
            F.max("unit_price").alias("list_price")
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Deduplicate the stream, emitting each row only in the batch where it first appears.

        The current timestamp is constant within a batch, so it identifies the batch.
        ``dropDuplicates`` would shuffle every copy of a heavily duplicated row to one task, whereas
        an aggregation combines copies before the shuffle.
        """
        is_new = F.min("batch_time") == F.max("batch_time")
        grouped = source_df.withColumn("batch_time", current_timestamp()).groupBy(
            *SALES
        )
        return grouped.agg(is_new.alias("is_new")).filter("is_new").drop("is_new")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with_region_df = batch_df.join(self._regions, "country", "left")
        self.journal.stage(
            ENRICHED_SALES,
            batch_no,
            with_region_df.join(self._prices, "item_type", "left"),
        )

    def result(self) -> DataFrame:
        return self.journal.read(ENRICHED_SALES).drop("batch_no")
