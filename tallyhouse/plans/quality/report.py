"""Run data quality check suites on the built layers and determine whether a run passes."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from tallyhouse.operators.quantiles import count_rows_where
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.model.layers import Layers
from tallyhouse.plans.model.marts import MARTS
from tallyhouse.plans.model.pricing import ROUNDING_EXPRESSIONS
from tallyhouse.plans.quality.checks import NOT_EMPTY, Check, Suite
from tallyhouse.plans.quality.snapshot import SNAPSHOT
from tallyhouse.plans.quality.suites import CHANNEL_SNAPSHOT, FULL_SUITE
from tallyhouse.session import run_in_parallel, create_literal_df
from tallyhouse.sources.scratch import materialize_all
from tallyhouse.sources.warehouse import Table

_CHECK_KEY_LAYOUT = {"relation": "string", "check_name": "string"}
_FAILURE_COUNT_LAYOUT = {**_CHECK_KEY_LAYOUT, "failures": "bigint"}
CHECK_RESULTS = Table(
    "audit",
    "check_results",
    {**_FAILURE_COUNT_LAYOUT, "status": "string", "run_ok": "boolean"},
)
CHECK_VIOLATIONS = Table(
    "audit", "check_violations", {**_CHECK_KEY_LAYOUT, "violation": "string"}
)

Relations = Mapping[str, DataFrame]


class ChecksFailed(RuntimeError):
    """Raised when at least one data quality check finds violations."""


def check_layers(
    layers: Layers, snapshot: DataFrame | None = None, suite: Suite = FULL_SUITE
) -> DataFrame:
    """Run the checks, then write and return the report. Failed checks do not trigger a rollback.

    The channel mart is compared with ``snapshot``, falling back to the stored snapshot. If
    neither exists, that check is reported as skipped.
    """
    counts_df = count_failures(load_suite_relations(layers, suite, snapshot), suite)
    run_ok = counts_df.agg(F.max("failures") == 0).scalar()
    report_df = counts_df.withColumns(
        {"status": status_from_failures("failures", "skipped"), "run_ok": run_ok}
    )
    return layers.warehouse.overwrite(CHECK_RESULTS, report_df)


def raise_on_failed_checks(report_df: DataFrame) -> None:
    """Raise ``ChecksFailed`` listing the failed checks, if the report contains any."""
    failed_rows = report_df.filter(col("status") == "fail").collect()
    if failed_rows:
        names = sorted(
            f"{row.relation}.{row.check_name} ({row.failures})" for row in failed_rows
        )
        raise ChecksFailed(f"Failed checks: {', '.join(names)}")


def store_violations(layers: Layers, snapshot: DataFrame | None = None) -> DataFrame:
    """Write and return the violation details for every failure counted in the report."""
    violations_df = list_violations(
        load_suite_relations(layers, FULL_SUITE, snapshot), FULL_SUITE
    )
    return layers.warehouse.overwrite(CHECK_VIOLATIONS, violations_df)


def load_suite_relations(
    layers: Layers, suite: Suite, snapshot: DataFrame | None = None
) -> Relations:
    """Load the suite's relations. Marts are views, so they are materialized once for all checks."""
    layers.require_built()
    dependencies = (
        name for checks in suite.values() for check in checks for name in check.needs
    )
    names = {*suite, *dependencies} - {CHANNEL_SNAPSHOT}
    marts = materialize_all(
        {m.name: layers.audited(m) for m in MARTS if m.name in names}
    )
    relations = {name: layers[name] for name in names - set(marts)} | marts
    if snapshot is None and layers.warehouse.holds(SNAPSHOT):
        snapshot = layers.warehouse.read(SNAPSHOT)
    return relations if snapshot is None else {**relations, CHANNEL_SNAPSHOT: snapshot}


def count_failures(relations: Relations, suite: Suite) -> DataFrame:
    """Return one row per check with its ``failures`` count, or null if a dependency is missing."""
    aggregates = materialize_all(
        _build_summaries(relations, suite) | _build_key_profiles(relations, suite)
    )
    # Each query returns a single row of failure counts for a relation, with one column per check.
    count_queries: list[tuple[str, DataFrame]] = []
    for name, checks in suite.items():
        single_scan_checks = [
            check for check in checks if check.rule or check is NOT_EMPTY
        ]
        profile_df = aggregates.get(name) or _profile_by_keys(
            relations[name], [], checks
        )
        if single_scan_checks:
            count_queries.append(
                (name, profile_df.agg(*map(_count_in_profile, single_scan_checks)))
            )
        for check in checks:
            if check.foreign_key and name in aggregates:
                orphans_df = _find_violations(
                    check, name, {**relations, name: profile_df}, aggregates
                )
                count_queries.append(
                    (
                        name,
                        orphans_df.agg(count_rows_where(lit(True)).alias(check.name)),
                    )
                )
            elif check not in single_scan_checks and _can_run(check, relations):
                violations_df = _find_violations(check, name, relations, aggregates)
                count_queries.append(
                    (name, violations_df.agg(F.count("*").alias(check.name)))
                )
    spark = count_queries[0][1].sparkSession
    failure_counts = {
        name: dict.fromkeys(check.name for check in suite[name]) for name in suite
    }
    for name, counts in run_in_parallel(
        spark, lambda query: (query[0], query[1].first()), count_queries
    ):
        failure_counts[name].update(counts.asDict())
    rows = [
        (name, *count)
        for name, counts in failure_counts.items()
        for count in counts.items()
    ]
    return create_literal_df(spark, rows, _FAILURE_COUNT_LAYOUT)


def list_violations(relations: Relations, suite: Suite) -> DataFrame:
    """Return one row per violation, with the offending row, value or totals as JSON."""
    violation_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias(
        "violation"
    )
    aggregates = materialize_all(_build_summaries(relations, suite))
    violations = {}
    for name, checks in suite.items():
        violation_dfs = [
            _find_violations(check, name, relations, aggregates)
            .drop(*ROUNDING_EXPRESSIONS)
            .select(lit(check.name), violation_json)
            for check in checks
            if not check.rule and _can_run(check, relations)
        ]
        if failed_rules := [
            when(~expr(check.rule), check.name) for check in checks if check.rule
        ]:
            invalid_df = (
                relations[name]
                .drop(*ROUNDING_EXPRESSIONS)
                .filter(coalesce(*failed_rules).isNotNull())
            )
            violation_dfs.append(
                invalid_df.select(
                    explode(array_compact(array(*failed_rules))), violation_json
                )
            )
        violations[name] = reduce(DataFrame.union, violation_dfs).toDF(
            "check_name", "violation"
        )
    # Materialize per relation: AQE replans after every stage, which is slow for one combined plan.
    return union_with_label("relation", materialize_all(violations))


def status_from_failures(failures_col: str, null_status: str) -> Column:
    """Map a failure count to ``pass`` if zero, ``fail`` if positive, or ``null_status`` if null."""
    return (
        when(col(failures_col) == 0, "pass")
        .when(col(failures_col) > 0, "fail")
        .otherwise(null_status)
    )


def _build_summaries(relations: Relations, suite: Suite) -> dict[str, DataFrame]:
    """Build the summaries that checks read instead of full relations, keyed by function name."""
    requested = (
        pair
        for checks in suite.values()
        for c in checks
        for pair in c.summaries.items()
    )
    return {
        summarize.__name__: summarize(relations[name])
        for name, summarize in set(requested)
    }


def _build_key_profiles(relations: Relations, suite: Suite) -> dict[str, DataFrame]:
    """Aggregate each relation with multiple foreign keys to one row per key combination."""
    keys = {
        name: [c.foreign_key for c in suite[name] if c.foreign_key] for name in suite
    }
    return {
        n: _profile_by_keys(relations[n], keys[n], suite[n])
        for n in suite
        if len(keys[n]) > 1
    }


def _profile_by_keys(
    df: DataFrame, keys: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """Group by ``keys`` and compute ``row_count`` and the violation count for each row rule."""
    failure_counts = [
        count_if(~expr(check.rule)).alias(check.name) for check in checks if check.rule
    ]
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"), *failure_counts)


def _count_in_profile(check: Check) -> Column:
    count = coalesce(F.sum(check.name if check.rule else "row_count"), lit(0))
    return (count if check.rule else (count == 0).cast("bigint")).alias(check.name)


def _can_run(check: Check, relations: Relations) -> bool:
    return all(dependency in relations for dependency in check.needs)


def _find_violations(
    check: Check, name: str, relations: Relations, aggregates: Relations
) -> DataFrame:
    inputs = {
        **relations,
        **{n: aggregates[f.__name__] for n, f in check.summaries.items()},
    }
    return check.violations(
        *(inputs[input_name] for input_name in (name, *check.needs))
    )
