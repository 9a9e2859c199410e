"""Schema contracts and key constraints for the normalized layer.

Column names, types and widths are enforced. Parquet tables can't enforce keys, so they are audited.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit

from tallyhouse.operators.checks import find_primary_key_violations, find_orphan_rows
from tallyhouse.operators.contracts import (
    ContractError,
    compare_schema,
    validate_schema,
    validate_string_length,
)
from tallyhouse.operators.quantiles import count_rows, count_rows_where
from tallyhouse.session import create_literal_df
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse

PRIMARY_KEYS = {
    "region": "region",
    "country": "country",
    "product": "item_type",
    "order_priority": "order_priority",
    "orders": "id",
}
# (relation, column, parent relation). All of these columns must also be non-null.
FOREIGN_KEYS = (
    ("country", "region", "region"),
    ("orders", "country", "country"),
    ("orders", "order_priority", "order_priority"),
    ("orders", "product_id", "product"),
)

CONTRACT_FINDINGS = Table(
    "audit",
    "contract_findings",
    {
        "candidate": "string",
        "column_name": "string",
        "declared_type": "string",
        "found_type": "string",
        "verdict": "string",
        "written": "boolean",
        "target_rows": "bigint",
    },
)


def audit_keys(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per declared key constraint, with the number of rows that violate it.

    A relation is scanned twice: to check its primary key and to count its foreign key combinations.
    """

    def build_finding(
        df: DataFrame, relation: str, column: str, kind: str, failures: Column
    ) -> DataFrame:
        return df.select(
            lit(relation).alias("relation"),
            lit(column).alias("column_name"),
            lit(kind).alias("constraint_kind"),
            coalesce(failures, lit(0)).alias("failures"),
        )

    findings = [
        build_finding(
            find_primary_key_violations(relations[name], key),
            name,
            key,
            "primary_key",
            F.sum("n_records"),
        )
        for name, key in PRIMARY_KEYS.items()
    ]
    for name, foreign_keys in groupby(FOREIGN_KEYS, itemgetter(0)):
        parents = {column: parent for _, column, parent in foreign_keys}
        counts = materialize(count_rows(relations[name], *parents))
        for column, parent in parents.items():
            unmatched = find_orphan_rows(
                counts, column, relations[parent], PRIMARY_KEYS[parent]
            )
            findings.append(
                build_finding(
                    counts, name, column, "not_null", count_rows_where(isnull(column))
                )
            )
            findings.append(
                build_finding(
                    unmatched, name, column, "foreign_key", F.sum("row_count")
                )
            )
    return reduce(DataFrame.unionByName, findings)


def write_if_conforming(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Validate untrusted data and overwrite the table, or raise and leave the table unchanged.

    String lengths are validated in a separate pass to fail before the write starts.
    """
    validate_schema(df, table.layout, table.name)
    if table.text_width:
        validate_string_length(df, table.text_width, table.name)
    warehouse.overwrite(table, df)


def audit_candidate_writes(
    warehouse: Warehouse, table: Table, candidates: Mapping[str, DataFrame]
) -> DataFrame:
    """Try to write each candidate to the table in order, and store per-column contract results."""
    report = []
    for name, df in candidates.items():
        try:
            write_if_conforming(warehouse, table, df)
            written = True
        except ContractError:
            written = False
        target_rows = warehouse.read(table).count()
        report += [
            (name, *comparison, written, target_rows)
            for comparison in compare_schema(df, table.layout)
        ]
    findings = create_literal_df(warehouse.spark, report, CONTRACT_FINDINGS.layout)
    return warehouse.overwrite(CONTRACT_FINDINGS, findings)
