"""Export priced orders as a denormalized table for reporting tools that can't join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, year

from tallyhouse.functions.money import line_amounts
from tallyhouse.functions.orders import channel_label_sql, days_to_ship
from tallyhouse.plans.model.layers import Layers
from tallyhouse.plans.model.normalized import join_geography, join_prices


def denormalize_orders(layers: Layers) -> DataFrame:
    """Join orders to their dimensions: one row per order, matching region and cost/price pair."""
    orders_with_region = join_geography(
        layers["orders"], layers["country"], layers["region"]
    )
    return join_prices(orders_with_region, layers["product"]).select(
        col("source_order_id").alias("order_id"),
        "region",
        "country",
        "item_type",
        expr(channel_label_sql()).alias("sales_channel"),
        "order_date",
        days_to_ship().alias("days_to_ship"),
        "units_sold",
        "unit_cost",
        "unit_price",
        *line_amounts(),
    )


def export_by_year(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the export in ``output_dir``, partitioned by order year, and read it back.

    Each task writes its own rows for every year: repartitioning by year would limit parallelism.
    """
    with_year = df.withColumn("order_year", year("order_date"))
    writer = with_year.write.option("partitionOverwriteMode", "static")
    writer.parquet(output_dir, mode="overwrite", partitionBy="order_year")
    return (
        df.sparkSession.read.schema(with_year.schema)
        .parquet(output_dir)
        .select(*df.columns)
    )
