"""Business rules that span relations. Each rule returns its violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from tallyhouse.functions.money import grand_total, totals_match
from tallyhouse.operators.quantiles import count_rows, count_rows_where


def regions_without_country(region: DataFrame, country: DataFrame) -> DataFrame:
    """Return regions that have no matching country row or match a row with a null country."""
    joined_df = region.join(country, "region", "left")
    return joined_df.filter(col("country").isNull()).select("region")


def id_frequencies(clean: DataFrame) -> DataFrame:
    """Return each duplicate ``order_id`` with its ``n_records``; unique IDs are only counted."""
    id_counts_df = clean.groupBy("order_id").agg(count("*").alias("n_records"))
    duplicate_id = when(col("n_records") > 1, col("order_id")).alias("order_id")
    return count_rows(
        id_counts_df, duplicate_id, "n_records", isnotnull("order_id").alias("filled")
    )


def repeated_ids(frequencies: DataFrame) -> DataFrame:
    """Return the order IDs, including null, that are duplicated in the clean table."""
    return frequencies.filter(col("n_records") > 1).select("order_id", "n_records")


def order_count_gap(fact: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return one row with the clean and fact tables' distinct order ID counts, if they differ."""
    fact_count_df = fact.agg(
        count_distinct("source_order_id").alias("normalized_count")
    )
    counts_df = frequencies.unionByName(fact_count_df, allowMissingColumns=True).agg(
        count_rows_where(col("filled")).alias("raw_count"),
        F.max("normalized_count").alias("normalized_count"),
    )
    return counts_df.filter(col("raw_count") != col("normalized_count"))


def total_gap(mart: DataFrame, daily: DataFrame, measure: str) -> DataFrame:
    """Return one row with both grand totals of ``measure`` if ``mart`` and ``daily`` differ."""
    combined_df = mart.agg(grand_total(mart, measure).alias("mart")).unionByName(
        daily.agg(grand_total(daily, measure).alias("daily")), allowMissingColumns=True
    )
    totals_df = combined_df.agg(
        F.max("mart").alias("mart"), F.max("daily").alias("daily")
    )
    return totals_df.filter(~totals_match(col("mart"), col("daily"))).select(
        col("mart.amount").alias("mart_total"), col("daily.amount").alias("daily_total")
    )


def count_countries_per_region(df: DataFrame, output_col: str) -> DataFrame:
    """Count the distinct non-null countries per region as ``output_col``."""
    return df.groupBy("region").agg(count_distinct("country").alias(output_col))


def country_count_gaps(
    mart: DataFrame, region: DataFrame, country: DataFrame
) -> DataFrame:
    """Return regions whose country count differs between the geography mart and the dimensions.

    Regions missing from the mart entirely are not reported.
    """
    expected_df = count_countries_per_region(
        country.join(region, "region"), "normalized_count"
    )
    counts_df = count_countries_per_region(mart, "analytics_count").join(
        expected_df, "region"
    )
    return counts_df.filter(col("analytics_count") != col("normalized_count"))


def channel_gap(mart: DataFrame) -> DataFrame:
    """Return one row with the distinct sales channel count, unless it is exactly two."""
    channel_count_df = mart.agg(count_distinct("sales_channel").alias("channel_count"))
    return channel_count_df.filter(col("channel_count") != 2)
