"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, explode, least, sequence

from tallyhouse.operators.joins import null_safe_join


def fill_missing_dates(
    df: DataFrame, keys: Sequence[str], date_column: str, at_least: int = 1
) -> DataFrame:
    """Fill gaps so that every series has a row for each date in the overall date range.

    ``df`` must have non-null dates and at most one row per key and date. It is scanned several
    times, so materialize it first. Its other columns must be numeric; null or missing values become
    0. A range shorter than ``at_least`` days is extended backwards.
    """
    start_date = least(F.min(date_column), date_sub(F.max(date_column), at_least - 1))
    series = df.agg(sequence(start_date, F.max(date_column)).alias("_days"))
    if keys:
        series = df.select(*keys).distinct().withColumn("_days", series.scalar())
    date_spine = series.select(*keys, explode("_days").alias(date_column))
    measures = [name for name in df.columns if name not in date_spine.columns]
    return null_safe_join(date_spine, df, date_spine.columns, "left").fillna(
        0, measures
    )
