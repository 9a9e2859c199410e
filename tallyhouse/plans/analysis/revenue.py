"""Revenue and profit breakdowns and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    trunc,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.money import PROFIT, REVENUE, to_cents, sum_money, whole_cents
from tallyhouse.operators.ranking import add_running_total, top_n_per_group

# An item gets the first class whose threshold exceeds the revenue share of all higher-ranked items.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def compute_monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue per country with month-over-month and year-over-year ratios."""
    month = trunc("order_date", "month").alias("order_month")
    monthly = (
        orders.dropna(subset="order_date")
        .groupBy("country", month)
        .agg(count("*").alias("order_count"), sum_money(REVENUE).alias("total_revenue"))
    )
    month_index = year("order_month") * 12 + F.month("order_month")
    window = Window.partitionBy("country").orderBy(month_index)

    def growth_ratio(lag_months: int) -> Column:
        prior_revenue = F.max("total_revenue").over(
            window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide("total_revenue", prior_revenue)

    return monthly.withColumns(
        {"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)}
    )


def top_items_by_profit(orders: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` items by profit for each country and year."""
    keys = ["country", "order_year"]
    totals = (
        orders.withColumns({"order_year": year("order_date"), "profit": expr(PROFIT)})
        .dropna(subset=[*keys, "item_type", "profit"])
        .groupBy(*keys, "item_type")
        .agg(
            sum_money("profit").alias("total_profit"),
            F.sum("units_sold").alias("total_units"),
        )
    )
    ranked = top_n_per_group(
        totals, keys, [whole_cents("total_profit").desc(), "item_type"], n
    )
    return ranked.select(*keys, "rank_no", "item_type", "total_profit", "total_units")


def assign_abc_classes(orders: DataFrame) -> DataFrame:
    """Classify each region's positive-revenue items by the revenue share of higher-ranked items."""
    grouped = orders.dropna(subset=["region", "item_type"]).groupBy(
        "region", "item_type"
    )
    totals = grouped.agg(sum_money(REVENUE).alias("total_revenue")).filter(
        col("total_revenue") > 0
    )
    # Sums in cents are exact, so an item on a class boundary is classified deterministically.
    cents = to_cents("total_revenue")
    sort_keys = [whole_cents("total_revenue").desc(), "item_type"]
    preceding_total = col("running_total") - cents
    region_total = col("group_total")
    abc_class = (
        when(preceding_total * 100 < region_total * CLASS_A_PERCENT, "A")
        .when(preceding_total * 100 < region_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return add_running_total(totals, ["region"], sort_keys, cents).select(
        *totals.columns,
        (col("running_total") / region_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_revenue_bridge(orders: DataFrame) -> DataFrame:
    """Split each item's year-over-year revenue change into volume and price effects.

    The volume effect is the change from ``prior_revenue`` to ``revenue_at_prior_price``. The
    price effect is the remaining change to ``total_revenue``.
    """
    sales = orders.dropna(subset=["item_type", "order_date", "unit_price"]).filter(
        "units_sold > 0"
    )
    yearly = sales.groupBy("item_type", year("order_date").alias("order_year")).agg(
        F.sum("units_sold").alias("total_units"),
        sum_money(REVENUE).alias("total_revenue"),
    )
    prior_year_window = (
        Window.partitionBy("item_type").orderBy("order_year").rangeBetween(-1, -1)
    )
    prior_units = F.max("total_units").over(prior_year_window)
    prior_revenue = F.max("total_revenue").over(prior_year_window)
    return yearly.select(
        "item_type",
        "order_year",
        prior_units.alias("prior_units"),
        "total_units",
        prior_revenue.alias("prior_revenue"),
        (col("total_units") * prior_revenue / prior_units).alias(
            "revenue_at_prior_price"
        ),
        "total_revenue",
    ).dropna(subset="prior_units")


def estimate_price_elasticity(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each item.

    Items with fewer than three orders, or only one distinct price or quantity, are excluded.
    """
    sales = orders.dropna(subset="item_type").filter(
        "units_sold > 0 AND unit_price > 0"
    )
    log_units = log("units_sold")
    log_price = log("unit_price")
    fits = sales.groupBy("item_type").agg(
        count("*").alias("order_count"),
        count_distinct("unit_price").alias("price_count"),
        (F.min("units_sold") < F.max("units_sold")).alias("sizes_vary"),
        regr_slope(log_units, log_price).alias("elasticity"),
        regr_intercept(log_units, log_price).alias("intercept"),
        regr_r2(log_units, log_price).alias("r_squared"),
    )
    return fits.filter("order_count >= 3 AND price_count >= 2 AND sizes_vary").drop(
        "sizes_vary"
    )
