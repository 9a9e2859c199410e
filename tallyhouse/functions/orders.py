"""Derived column expressions for orders."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    expr,
    floor,
    unix_seconds,
)

from tallyhouse.schema import OFFLINE, ONLINE

# Placeholder for nulls in a surrogate key. Stored keys depend on this exact value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

_SECONDS_PER_DAY = 86_400


def surrogate_key_sql(*columns: str) -> str:
    """Return SQL for a deterministic surrogate key: the hex MD5 of the dash-separated values."""
    parts = (f"coalesce(CAST({name} AS STRING), '{NULL_KEY_PART}')" for name in columns)
    return f"md5(concat_ws('-', {', '.join(parts)}))"


def surrogate_key(*columns: str) -> Column:
    """Return the ``surrogate_key_sql`` expression as a Column."""
    return expr(surrogate_key_sql(*columns))


def channel_flag_sql(channel_col: str = "sales_channel") -> str:
    """Return SQL that maps exactly ``Online`` to true, ``Offline`` to false and others to null."""
    return (
        f"CASE {channel_col} WHEN '{ONLINE}' THEN true WHEN '{OFFLINE}' THEN false END"
    )


def channel_flag(channel_col: str = "sales_channel") -> Column:
    """Return the ``channel_flag_sql`` expression as a Column."""
    return expr(channel_flag_sql(channel_col))


def channel_label_sql(flag_col: str = "is_online") -> str:
    """Return SQL for the channel's report label. An unknown channel is reported as ``Offline``."""
    return f"if({flag_col}, '{ONLINE}', '{OFFLINE}')"


def days_to_ship() -> Column:
    """Return the number of days from order to shipment, which may be negative."""
    return datediff("ship_date", "order_date")


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(ts_col) / _SECONDS_PER_DAY).cast("int")
    )
