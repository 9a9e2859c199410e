"""High-watermark appends to the orders fact table, and detection of the orders they skip."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.splitting import iter_distinct_values
from tallyhouse.plans.model.cleaning import (
    clean_orders,
    precedence_sort_keys,
    compute_validity_periods,
)
from tallyhouse.plans.model.normalized import ORDERS, build_fact_rows
from tallyhouse.schema import SALES
from tallyhouse.sources.journal import CommitLog, all_steps
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, View, Warehouse

# Step number of the initial load. It sorts before every 32-bit load number.
_INITIAL_STEP = -(2**32)
_APPENDED_TABLE = Table(
    "normalized", "appended_orders", {**ORDERS.layout, "step": "bigint"}, "step"
)
APPENDED_ORDERS = View.of(
    _APPENDED_TABLE, [*ORDERS.layout, "try_cast(step AS INT) AS load_no"]
)


def get_append_journal(warehouse: Warehouse) -> CommitLog:
    """Return the commit log that tracks which loads have been appended."""
    return CommitLog(warehouse, _APPENDED_TABLE.name, {APPENDED_ORDERS: all_steps})


def append_newer_orders(
    warehouse: Warehouse, raw: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Append each load's cleaned orders dated after the high watermark and return the fact table.

    The table is append-only by design, at the cost of skipping late-arriving, same-day and undated
    orders. Until a stored order has a date, all new order IDs are appended, so the first step is
    a full build. ``deliveries`` must contain all loads so far.
    """
    commit_log = get_append_journal(warehouse)
    step = col("step")
    if commit_log.pending([_INITIAL_STEP]):
        commit_log.write(
            _APPENDED_TABLE, _INITIAL_STEP, build_fact_rows(clean_orders(raw))
        )
    rows = raw.select(*SALES, lit(_INITIAL_STEP).alias("step")).union(
        deliveries.select(*SALES, "load_no")
    )
    watermark = versions = None
    for load_no in commit_log.pending(iter_distinct_values(deliveries, "load_no")):
        existing = commit_log.read(_APPENDED_TABLE)
        watermark = _get_high_watermark(existing, at_least=watermark)
        if watermark is None:
            orders = build_fact_rows(clean_orders(rows.filter(step <= load_no)))
            new_rows = null_safe_join(
                orders, existing, ["source_order_id"], "left_anti"
            )
        else:
            versions = versions or materialize(
                _validity_periods_after_watermark(rows, watermark)
            )
            is_current = (step <= load_no) & (
                isnull("beaten_in") | (col("beaten_in") > load_no)
            )
            new_rows = build_fact_rows(
                versions.filter(is_current & (col("order_date") > watermark))
            )
        commit_log.write(_APPENDED_TABLE, load_no, new_rows)
    return commit_log.read(APPENDED_ORDERS)


def find_orders_skipped_by_append(raw: DataFrame, increment: DataFrame) -> DataFrame:
    """Return the increment's new order IDs that a high-watermark append would skip, with reasons.

    ``raw_count`` is the total number of distinct order IDs, and ``normalized_count`` is the number
    the fact table would contain.
    """
    rows = raw.select("order_id", "order_date", lit(True).alias("stored")).union(
        increment.select("order_id", "order_date", lit(False))
    )
    ids = materialize(
        rows.groupBy("order_id").agg(
            F.min("order_date").alias("order_date"),
            F.min(when(col("stored"), col("order_date"))).alias("stored_date"),
            bool_or("stored").alias("stored"),
        )
    )
    watermark, id_count = ids.agg(F.max("stored_date"), count("order_id")).first()
    order_date = col("order_date")
    reason = (
        when(order_date.isNull(), "undated")
        .when(order_date == watermark, "same_day")
        .when(order_date < watermark, "late")
    )
    new_ids = ids.filter(
        ~col("stored") & isnotnull("order_id") & lit(watermark is not None)
    )
    skipped = new_ids.select("order_id", order_date, reason.alias("reason")).dropna(
        subset="reason"
    )
    raw_count = lit(id_count).cast("bigint")
    skip_count = skipped.agg(count("*")).scalar()
    return skipped.withColumns(
        {"raw_count": raw_count, "normalized_count": raw_count - skip_count}
    )


def _validity_periods_after_watermark(rows: DataFrame, watermark: date) -> DataFrame:
    """Compute validity periods for rows after the watermark, for all pending loads in one pass.

    Only those rows are cleaned. An earlier-dated row for the same order always takes precedence,
    so only IDs and dates are read from the history.
    """
    order_date = col("order_date")
    recent = rows.filter(order_date > watermark)
    history = rows.filter(order_date <= watermark).select(
        "order_id", "order_date", "step"
    )
    recent_ids = materialize(recent.select("order_id").distinct())
    matching_history = null_safe_join(history, recent_ids, ["order_id"], "left_semi")
    candidates = recent.unionByName(matching_history, allowMissingColumns=True)
    return compute_validity_periods(
        first_per_group(candidates, ["order_id", "step"], precedence_sort_keys())
    )


def _get_high_watermark(orders: DataFrame, at_least: date | None) -> date | None:
    """Return the latest stored order date, using the previous watermark to skip older files."""
    recent = (
        orders if at_least is None else orders.filter(col("order_date") >= at_least)
    )
    latest = recent.select("order_date").orderBy(desc("order_date")).first()
    return latest and latest.order_date
