"""The 71 data quality checks that a build must pass, grouped by layer and relation."""

from functools import partial

from tallyhouse.plans.model.normalized import ORDERS
from tallyhouse.plans.quality import rules
from tallyhouse.plans.quality.checks import (
    NOT_EMPTY,
    Check,
    Suite,
    accepted_values,
    in_range,
    not_null,
    relationship,
    row_rule,
    unique,
    unique_combination,
)
from tallyhouse.plans.quality.snapshot import SNAPSHOT, snapshot_differences
from tallyhouse.schema import CHANNELS, PRIORITIES

# Relation name used to supply a snapshot of the channel mart for comparison.
CHANNEL_SNAPSHOT = SNAPSHOT.name
EQUALS_SNAPSHOT = Check(
    "equals_snapshot", snapshot_differences, needs=(CHANNEL_SNAPSHOT,)
)

_CLEAN_ID_SUMMARIES = {"raw_sales_data_clean": rules.id_frequencies}

REQUIRED_COLUMNS = ("order_id", "region", "country", "item_type", "units_sold")
# Validation rules that every incoming sales row must satisfy.
SOURCE_RULES = {
    **{f"not_null_{column}": f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS},
    "range_units_sold": "units_sold > 0",
}
SHIP_AFTER_ORDER = row_rule("ship_after_order", "ship_date >= order_date")
PRICE_COVERS_COST = row_rule("price_covers_cost", "unit_price >= unit_cost")


def _reconciliation_check(measure: str) -> Check:
    find_mismatch = partial(rules.total_gap, measure=f"total_{measure}")
    return Check(f"{measure}_reconciles", find_mismatch, needs=("revenue_by_date",))


RAW_SUITE: Suite = {
    "raw_sales_data": [
        NOT_EMPTY,
        *(row_rule(name, sql) for name, sql in SOURCE_RULES.items()),
    ],
    "raw_sales_data_clean": [
        Check("deduplicated", rules.repeated_ids, summaries=_CLEAN_ID_SUMMARIES)
    ],
}

DIMENSION_SUITE: Suite = {
    "region": [
        NOT_EMPTY,
        *not_null("region"),
        unique("region"),
        unique_combination("region"),
        Check("has_countries", rules.regions_without_country, needs=("country",)),
    ],
    "country": [
        NOT_EMPTY,
        *not_null("country", "region"),
        unique("country"),
        relationship("region", "region", "region"),
    ],
    "product": [
        NOT_EMPTY,
        *not_null("item_type", "unit_cost", "unit_price"),
        unique("item_type"),
        in_range("unit_cost", ">= 0"),
        in_range("unit_price", ">= 0"),
        PRICE_COVERS_COST,
    ],
    "order_priority": [
        NOT_EMPTY,
        *not_null("order_priority"),
        unique("order_priority"),
        accepted_values("order_priority", PRIORITIES),
    ],
}

ORDERS_SUITE: Suite = {
    "orders": [
        NOT_EMPTY,
        *not_null(*ORDERS.layout),
        unique("id"),
        relationship("country", "country", "country"),
        relationship("order_priority", "order_priority", "order_priority"),
        relationship("product_id", "product", "item_type"),
        in_range("units_sold", "> 0"),
        SHIP_AFTER_ORDER,
        Check(
            "complete",
            rules.order_count_gap,
            needs=tuple(_CLEAN_ID_SUMMARIES),
            summaries=_CLEAN_ID_SUMMARIES,
        ),
    ],
}

MART_SUITE: Suite = {
    "revenue_by_date": [
        *not_null("order_date", "total_revenue"),
        in_range("total_revenue", ">= 0"),
    ],
    "performance_by_channel": [
        *not_null("sales_channel", "total_revenue"),
        accepted_values("sales_channel", CHANNELS),
        in_range("total_revenue", ">= 0"),
        EQUALS_SNAPSHOT,
        Check("both_channels", rules.channel_gap),
        _reconciliation_check("revenue"),
    ],
    "performance_by_order_priority": [
        *not_null("order_priority", "avg_days_to_ship"),
        accepted_values("order_priority", PRIORITIES),
        in_range("avg_days_to_ship", ">= 0"),
        row_rule("ship_time_nonnegative", "avg_days_to_ship >= 0"),
    ],
    "performance_by_region": [
        *not_null("region", "total_revenue"),
        relationship("region", "region", "region"),
        in_range("total_revenue", ">= 0"),
        Check("country_counts", rules.country_count_gaps, needs=("region", "country")),
    ],
    "product_performance": [
        *not_null("item_type"),
        relationship("item_type", "product", "item_type"),
        in_range("profit_margin", "<= 100"),
        _reconciliation_check("profit"),
    ],
}

FULL_SUITE: Suite = {**RAW_SUITE, **DIMENSION_SUITE, **ORDERS_SUITE, **MART_SUITE}
