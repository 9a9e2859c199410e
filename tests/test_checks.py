"""Tests that data quality checks pass on valid layers and fail on deliberately corrupted ones."""

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.crosscheck import build_expected_sql
from tallyhouse.plans.model.layers import Layers
from tallyhouse.plans.model.marts import PERFORMANCE_BY_CHANNEL, REVENUE_BY_DATE
from tallyhouse.plans.model.normalized import ORDERS
from tallyhouse.plans.quality import declared, queries, report
from tallyhouse.plans.quality.constraints import audit_keys, audit_candidate_writes
from tallyhouse.plans.quality.rules import total_gap
from tallyhouse.plans.quality.suites import CHANNEL_SNAPSHOT, FULL_SUITE, MART_SUITE
from tallyhouse.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import make_golden_df, sale, sales

ALL_CHECKS = {
    (name, check.name) for name, checks in FULL_SUITE.items() for check in checks
}


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(Warehouse.scratch(spark), make_golden_df(spark)).build()


@pytest.fixture(scope="module")
def relations(layers):
    return report.load_suite_relations(
        layers, FULL_SUITE, layers["performance_by_channel"]
    )


def get_failed_checks(relations, suite=FULL_SUITE):
    counts = report.count_failures(relations, suite).collect()
    return {(row.relation, row.check_name) for row in counts if row.failures}


def make_invalid_rows(df):
    """Return each row with a duplicate, an all-invalid copy and an all-null copy."""
    invalid_by_type = {"string": "'?'", "boolean": "true"}
    invalid_by_column = {
        "order_date": "DATE '2001-01-01'",
        "ship_date": "DATE '2000-01-01'",
        "unit_price": "-2",
        "profit_margin": "101",
    }
    invalid_exprs = [
        invalid_by_column.get(name) or invalid_by_type.get(dtype, "-1")
        for name, dtype in df.dtypes
    ]
    null_exprs = ["NULL"] * len(invalid_exprs)
    return (
        df.union(df)
        .union(df.selectExpr(*invalid_exprs))
        .union(df.selectExpr(*null_exprs))
    )


def test_valid_build_passes_and_skips_snapshot_check(layers):
    results = report.check_layers(layers)
    report.raise_on_failed_checks(results)
    counts = results.groupBy("status", "run_ok").count()
    assert_rows(counts, [("pass", True, 70), ("skipped", True, 1)])


def test_matching_snapshot_passes(layers, relations):
    results = report.check_layers(layers, relations[CHANNEL_SNAPSHOT])
    assert_rows(results.groupBy("status").count(), [("pass", 71)])
    assert audit_keys(relations).filter("failures > 0").isEmpty()


def test_every_check_can_fail(relations):
    failed_checks = get_failed_checks(
        {name: df.limit(0) for name, df in relations.items()}
    )
    assert {check for _, check in failed_checks} == {"not_empty", "both_channels"}
    for name, checks in FULL_SUITE.items():
        failed_checks |= get_failed_checks(
            {**relations, name: make_invalid_rows(relations[name])}, {name: checks}
        )
    without_spain_df = relations["performance_by_region"].filter("country <> 'Spain'")
    failed_checks |= get_failed_checks(
        {**relations, "performance_by_region": without_spain_df}, MART_SUITE
    )
    assert failed_checks == ALL_CHECKS


def test_failed_checks_raise_with_check_names_without_rollback(spark, warehouse):
    layers = Layers(warehouse, sales(spark, sale(1, ship_date=None))).build()
    with pytest.raises(report.ChecksFailed, match=r"orders\.not_null_ship_date \(1\)"):
        report.raise_on_failed_checks(report.check_layers(layers))
    assert layers["orders"].count() == 1


def test_very_large_totals_reconcile(spark, warehouse):
    rows = [
        sale(
            i,
            day=i % 28 + 1,
            item_type=f"item {i % 13}",
            sales_channel=("Online", "Offline")[i % 2],
            units_sold=7 ** (i % 19),
            unit_price=847.27 + i % 3,
            unit_cost=0.0,
        )
        for i in range(500)
    ]
    layers = Layers(warehouse, sales(spark, *rows)).build()
    assert not get_failed_checks(
        report.load_suite_relations(layers, MART_SUITE), MART_SUITE
    )


def test_large_daily_totals_with_fractional_cent_prices_reconcile(spark, warehouse):
    rows = [
        sale(day, day, units_sold=5_000_000_001, unit_price=1.004)
        for day in range(1, 29)
    ]
    marts = Layers(warehouse, sales(spark, *rows)).build()
    mismatch_df = total_gap(
        marts["performance_by_channel"], marts["revenue_by_date"], "total_revenue"
    )
    assert mismatch_df.collect() == []


def test_two_cent_mismatch_is_detected_beyond_double_precision(spark):
    def build_mart(model, *rows):
        return (
            Layers(Warehouse.scratch(spark), sales(spark, *rows))
            .build([model])
            .audited(model)
        )

    huge_sale = sale(1, units_sold=2**58)
    tiny_sale = sale(2, item_type="Pin", units_sold=1, unit_price=0.02)
    mismatch_df = total_gap(
        build_mart(PERFORMANCE_BY_CHANNEL, huge_sale),
        build_mart(REVENUE_BY_DATE, huge_sale, tiny_sale),
        "total_revenue",
    )
    assert mismatch_df.collect() == [(20.0 * 2**58, 20.0 * 2**58)]


def test_only_candidates_matching_schema_overwrite_table(layers, warehouse):
    fact_df = layers["orders"]
    single_row_df = layers["orders"].limit(1)
    candidates = {
        "reordered": fact_df.select(*reversed(fact_df.columns)),
        "retyped": single_row_df.withColumn(
            "units_sold", col("units_sold").cast("int")
        ),
        "renamed": single_row_df.withColumnRenamed("ship_date", "shipped"),
        "overlong": single_row_df.withColumn("country", lit("x" * 256)),
    }
    audit_df = audit_candidate_writes(warehouse, ORDERS, candidates)
    assert_rows(
        audit_df.select("candidate", "written", "target_rows").distinct(),
        [(name, name == "reordered", 5) for name in candidates],
    )
    assert_rows(
        audit_df.filter("verdict <> 'ok'").drop("candidate", "written", "target_rows"),
        [
            ("units_sold", "bigint", "int", "wrong_type"),
            ("ship_date", "date", None, "missing"),
            ("shipped", None, "date", "extra"),
        ],
    )
    assert_rows(warehouse.read(ORDERS), fact_df.collect())


def test_all_declared_rules_run_when_batched(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(declared, "RULES_PER_SCAN", 7)
    actual_df = queries.run_declared_checks(spark, awkward_dir)
    assert_matches_sql(
        actual_df, build_expected_sql("run_declared_checks"), awkward_dir
    )
