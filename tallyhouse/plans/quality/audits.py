"""Audits that list data quality issues in the sales data for remediation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.money import grand_total, totals_match
from tallyhouse.functions.names import normalize_name
from tallyhouse.operators import checks as find
from tallyhouse.operators.quantiles import count_rows
from tallyhouse.operators.similarity import edit_distance_join
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.model.normalized import build_fact_rows
from tallyhouse.plans.quality.suites import (
    PRICE_COVERS_COST,
    SHIP_AFTER_ORDER,
    SOURCE_RULES,
)
from tallyhouse.schema import CHANNELS, PRIORITIES
from tallyhouse.sources.scratch import materialize

ACCEPTED_CODES = {"sales_channel": CHANNELS, "order_priority": PRIORITIES}


def violates_source_rules() -> Column:
    """Return a non-null boolean column that is true when a sales row violates any source rule."""
    return expr(" AND ".join(SOURCE_RULES.values())).eqNullSafe(False)


def find_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return rows that violate a source rule, listing all violated rules in ``broken_rules``."""
    violated_rules = [when(~expr(rule), name) for name, rule in SOURCE_RULES.items()]
    return raw.filter(violates_source_rules()).withColumn(
        "broken_rules", concat_ws(",", *violated_rules)
    )


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return duplicate order ids and duplicate (order id, order date) pairs."""
    duplicate_ids = find.repeated_values(raw, "order_id")
    duplicate_pairs = find.repeated_combinations(raw, ["order_id", "order_date"])
    return union_with_label(
        "check_name", {"unique_combination": duplicate_pairs, "unique": duplicate_ids}
    )


def find_unknown_codes(raw: DataFrame) -> DataFrame:
    """Return channel and priority codes outside the accepted values, with their frequencies."""
    unknown_by_column = {
        column: find.unaccepted_values(raw, column, codes).withColumnRenamed(
            column, "bad_value"
        )
        for column, codes in ACCEPTED_CODES.items()
    }
    return union_with_label("column_name", unknown_by_column)


def find_orphan_deliveries(
    deliveries: DataFrame, country: DataFrame, product: DataFrame
) -> DataFrame:
    """Return one row for each delivered country or item reference missing from its dimension."""
    orphans_by_column = {
        column: find.find_orphan_rows(deliveries, column, parent, column).select(
            col(column).alias("orphan_value"), "load_no", "order_id", "order_date"
        )
        for column, parent in {"country": country, "item_type": product}.items()
    }
    return union_with_label("column_name", orphans_by_column)


def find_early_shipments(orders: DataFrame) -> DataFrame:
    """Return orders whose ship date precedes their order date."""
    violations = SHIP_AFTER_ORDER.violations(build_fact_rows(orders))
    return violations.select("id", "source_order_id", "order_date", "ship_date")


def find_sales_below_cost(orders: DataFrame) -> DataFrame:
    """Return products priced below cost, with the number of affected orders."""
    products = PRICE_COVERS_COST.violations(orders).groupBy(
        "item_type", "unit_price", "unit_cost"
    )
    return products.agg(count("*").alias("order_count"))


def compute_region_coverage(orders: DataFrame) -> DataFrame:
    """Count each region's countries and how many of them appear in the geography mart.

    A country appears in the mart, under each of its regions, if any of its orders has a
    non-null item type.
    """
    has_item = bool_or(col("item_type").isNotNull()).alias("has_item")
    region_countries = materialize(orders.groupBy("region", "country").agg(has_item))
    mart_countries = (
        region_countries.filter("has_item")
        .select("country", lit(True).alias("shown"))
        .distinct()
    )
    has_geography = col("region").isNotNull() & col("country").isNotNull()
    normalized_count = count_if(has_geography)
    analytics_count = count_if(has_geography & col("shown"))
    return (
        region_countries.join(mart_countries, "country", "left")
        .groupBy("region")
        .agg(
            normalized_count.alias("normalized_count"),
            analytics_count.alias("analytics_count"),
            bool_or(~has_geography).alias("lacks_country"),
            ((analytics_count > 0) & (analytics_count != normalized_count)).alias(
                "counts_differ"
            ),
        )
    )


def reconcile_marts(
    daily_mart: DataFrame, other_marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each mart's revenue and profit grand totals with those of the daily mart."""
    totals = union_with_label(
        "mart",
        {name: _compute_grand_totals(df, "mart") for name, df in other_marts.items()},
    )
    return totals.join(_compute_grand_totals(daily_mart, "daily"), "measure").select(
        "mart",
        "measure",
        *(col(name)["amount"].alias(name) for name in ("mart_total", "daily_total")),
        totals_match(col("mart_total"), col("daily_total")).alias("agrees"),
    )


def suggest_countries(
    raw: DataFrame, country_dim: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each country missing from the stored dimension, with its closest match if any.

    Edit distance ignores case, leading and trailing spaces, and Unicode normalization form.
    Ties go to the stored name that sorts first.
    """
    known = country_dim.select(col("country").alias("matched_country")).dropna()
    unknown = materialize(
        find.find_orphan_rows(
            count_rows(raw, "country"), "country", country_dim, "country"
        )
    )
    candidates = edit_distance_join(
        unknown.select("country", normalize_name(col("country")).alias("spelling")),
        "spelling",
        known.withColumn("known_spelling", normalize_name(col("matched_country"))),
        "known_spelling",
        max_distance,
    )
    best_match = F.min(struct("edit_distance", "matched_country")).alias("best")
    return unknown.join(
        candidates.groupBy("country").agg(best_match), "country", "left"
    ).select("country", "row_count", "best.matched_country", "best.edit_distance")


def _compute_grand_totals(mart: DataFrame, prefix: str) -> DataFrame:
    """Return the mart's grand totals as two rows, one for revenue and one for profit."""
    totals = [
        struct(
            lit(measure).alias("measure"),
            grand_total(mart, f"total_{measure}").alias(f"{prefix}_total"),
        )
        for measure in ("revenue", "profit")
    ]
    return mart.agg(array(*totals).alias("totals")).select(inline("totals"))
