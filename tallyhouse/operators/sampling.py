"""Exact stratified sampling that avoids sorting an entire stratum in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, row_number, shiftright, xxhash64

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.quantiles import count_rows
from tallyhouse.sources.scratch import materialize

_BAND_BITS = 16


def stratified_sample(
    df: DataFrame, stratum: str, id_column: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's n rows, with a ``weight`` summing to n.

    Selects the rows with the lowest hashes of the unique ``id_column``, so the sample is
    independent of row order. Rows are first counted per hash range (band) to determine each band's
    quota. Only bands that contribute to the sample are then ranked, each independently.
    """
    id_hash = xxhash64(lit(seed), id_column)
    banded = materialize(df).withColumn("_band", shiftright(id_hash, 64 - _BAND_BITS))
    window = Window.partitionBy(stratum)
    stratum_size = F.sum("row_count").over(window)
    sample_size = ceil(stratum_size / one_in)
    band_offset = F.sum("row_count").over(window.orderBy("_band")) - col("row_count")
    quotas = count_rows(banded, stratum, "_band").select(
        stratum,
        "_band",
        (sample_size - band_offset).alias("_places"),
        (stratum_size / sample_size).alias("weight"),
    )
    candidates = null_safe_join(
        banded, materialize(quotas.filter("_places > 0")), [stratum, "_band"]
    )
    rank = row_number().over(
        Window.partitionBy(stratum, "_band").orderBy(id_hash, id_column)
    )
    sampled = candidates.withColumn("_place", rank).filter(
        col("_place") <= col("_places")
    )
    return sampled.select(*df.columns, "weight")
