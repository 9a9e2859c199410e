"""Input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import (
    DELIVERY,
    ITEM_PRICE,
    LINE,
    GEOGRAPHY,
    SALES,
    Layout,
    to_ddl,
)

# Timestamps are stored as UTC without a time zone. Declaring them as ``timestamp`` reads the
# same instants regardless of the session time zone.
LAYOUTS: dict[str, Layout] = {
    "raw_sales_data": SALES,
    "raw_sales_deliveries": DELIVERY,
    "source_archives": {
        "archive_id": "bigint",
        "archive_name": "string",
        "fetched_at": "timestamp",
        "zip_bytes": "binary",
    },
    "landing_lines": LINE,
    "stored_country": GEOGRAPHY,
    "stored_product": ITEM_PRICE,
    "dashboard_filters": {
        "filter_id": "bigint",
        "date_from": "date",
        "date_to": "date",
        "countries": "array<string>",
        "item_types": "array<string>",
    },
    "check_rules": {
        "rule_id": "bigint",
        "rule_kind": "string",
        "target_column": "string",
        "accepted": "array<string>",
        "min_value": "double",
        "max_value": "double",
    },
    "orders": {"o_custkey": "bigint", "o_totalprice": "double"},
    "customer": {"c_custkey": "bigint", "c_name": "string"},
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(LAYOUTS[table])).parquet(
        input_path(data_dir, table)
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed raw sales rows, including duplicates."""
    return read_input(spark, data_dir, "raw_sales_data")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales rows delivered in numbered incremental loads after the initial raw data."""
    return read_input(spark, data_dir, "raw_sales_deliveries")
