"""A stored snapshot of the channel mart, used as a baseline for later builds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.model.layers import Layers
from tallyhouse.plans.model.marts import PERFORMANCE_BY_CHANNEL
from tallyhouse.sources.warehouse import Table

SNAPSHOT = Table(
    "audit",
    "channel_snapshot",
    {
        "sales_channel": "string",
        "order_count": "bigint",
        "total_units": "bigint",
        "total_revenue": "double",
        "total_profit": "double",
    },
)

# Whole cents are summed exactly, so equivalent marts differ by at most a double's last digit.
_ABSOLUTE_NOISE, _RELATIVE_NOISE = 1e-6, 1e-15


def store_snapshot(layers: Layers) -> DataFrame:
    """Overwrite the snapshot with the current channel mart. Builds and checks never modify it."""
    layers.require_built()
    return layers.warehouse.overwrite(SNAPSHOT, layers[PERFORMANCE_BY_CHANNEL.name])


def compare_with_snapshot(mart: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs, labeled by ``side``: both, mart or snapshot."""
    new_df = mart.select(*SNAPSHOT.layout).distinct().alias("new")
    old_df = snapshot.select(*SNAPSHOT.layout).distinct().alias("old")
    join_conditions = [
        _matches_within_tolerance(name, data_type)
        for name, data_type in SNAPSHOT.layout.items()
    ]
    dfs_by_side = {
        "both": new_df.join(old_df, join_conditions, "left_semi"),
        "mart": new_df.join(old_df, join_conditions, "left_anti"),
        "snapshot": old_df.join(new_df, join_conditions, "left_anti"),
    }
    return union_with_label("side", dfs_by_side)


def snapshot_differences(mart: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the rows that appear only in the mart or only in the snapshot."""
    return compare_with_snapshot(mart, snapshot).filter(col("side") != "both")


def _matches_within_tolerance(name: str, data_type: str) -> Column:
    new = col(f"new.{name}")
    old = col(f"old.{name}")
    if data_type != "double":
        return new.eqNullSafe(old)
    tolerance = _ABSOLUTE_NOISE + F.abs(old) * _RELATIVE_NOISE
    return new.eqNullSafe(old) | (F.abs(new - old) <= tolerance)
