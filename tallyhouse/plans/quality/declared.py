"""Data quality checks that analysts define in a rules table instead of in code.

Each rule has a ``rule_kind``, a ``target_column`` and kind-specific settings:

- ``not_null`` counts rows with a null value.
- ``unique`` counts duplicated values.
- ``accepted_values`` counts the distinct values of a string column that are not in ``accepted``.
- ``range`` counts rows where a numeric column is outside ``min_value`` to ``max_value``.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    nanvl,
    when,
)

from tallyhouse.operators.profiling import has_value, value_counts
from tallyhouse.plans.quality.report import status_from_failures
from tallyhouse.sources.scratch import materialize

# Maximum number of row-level rules collected to the driver and evaluated in one scan.
RULES_PER_SCAN = 500


def evaluate_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule with its ``failures``. Inapplicable rules are marked ``invalid``.

    Row-level rules are evaluated during the scan. Only columns targeted by the other rules are
    grouped by value, and joins avoid skew from collecting a column's values under one key.
    Rule text is never executed as code.
    """
    applicable = rules.filter(_is_rule_applicable(df))
    is_row_level = col("rule_kind").isin("not_null", "range")
    findings = [
        rules.select("rule_id", when(_is_rule_applicable(df), 0)),
        *(
            _count_row_rule_failures(df, page)
            for page in _paginate_rules(applicable.filter(is_row_level))
        ),
        *_count_value_rule_failures(df, applicable.filter(~is_row_level)),
    ]
    partial_counts = reduce(DataFrame.union, findings).toDF("rule_id", "failures")
    counts = partial_counts.groupBy("rule_id").agg(F.sum("failures").alias("failures"))
    return counts.withColumn("status", status_from_failures("failures", "invalid"))


def _is_rule_applicable(df: DataFrame) -> Column:
    """Return whether a rule has a known kind and targets an existing column of a supported type."""
    kind = col("rule_kind")
    target = col("target_column")
    string_columns = [name for name, type_name in df.dtypes if type_name == "string"]
    numeric_columns = [
        name for name, type_name in df.dtypes if type_name in ("bigint", "double")
    ]
    return (
        (kind.isin("not_null", "unique") & target.isin(df.columns))
        | (
            (kind == "accepted_values")
            & target.isin(string_columns)
            & col("accepted").isNotNull()
        )
        | ((kind == "range") & target.isin(numeric_columns))
    )


def _paginate_rules(rules: DataFrame) -> Iterator[list[Row]]:
    remaining = ordered = rules.drop("accepted").orderBy("rule_id")
    while page := remaining.take(RULES_PER_SCAN):
        yield page
        remaining = ordered.filter(col("rule_id") > page[-1].rule_id)


def _count_row_rule_failures(df: DataFrame, rules: Sequence[Row]) -> DataFrame:
    def violates_rule(rule: Row) -> Column:
        value = col(rule.target_column)
        if rule.rule_kind == "not_null":
            return value.isNull()
        # Spark sorts NaN above every number, so convert NaN bounds to null (unbounded).
        low, high = (
            nanvl(lit(bound), lit(None)) for bound in (rule.min_value, rule.max_value)
        )
        return (value < low) | (value > high)

    counts = df.agg(
        array(*(count_if(violates_rule(rule)) for rule in rules)).alias("failures")
    )
    rule_ids = lit([rule.rule_id for rule in rules]).alias("rule_id")
    return counts.select(inline(arrays_zip(rule_ids, "failures")))


def _count_value_rule_failures(df: DataFrame, rules: DataFrame) -> list[DataFrame]:
    """Return partial failure counts for ``unique`` and ``accepted_values`` rules.

    An ``accepted_values`` rule counts every distinct value as a failure, then subtracts one for
    each accepted value present in the data.
    """
    target_columns = rules.agg(collect_set("target_column")).first()[0]
    if not target_columns:
        return []
    rules = rules.withColumnRenamed("target_column", "column_name")
    is_string_or_duplicate = isnotnull("text") | (has_value() & (col("row_count") > 1))
    frequencies = materialize(
        value_counts(df, sorted(target_columns)).filter(is_string_or_duplicate)
    )
    column_stats = frequencies.groupBy("column_name").agg(
        count("*").alias("distinct"), count_if(col("row_count") > 1).alias("repeated")
    )
    is_unique_rule = col("rule_kind") == "unique"
    failures = when(is_unique_rule, col("repeated")).otherwise(col("distinct"))
    accepted_values = rules.filter(~is_unique_rule).withColumn(
        "text", explode(array_distinct("accepted"))
    )
    return [
        rules.join(column_stats, "column_name").select("rule_id", failures),
        accepted_values.join(frequencies, ["column_name", "text"]).select(
            "rule_id", lit(-1)
        ),
    ]
