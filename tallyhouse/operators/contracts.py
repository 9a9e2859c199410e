"""Validate a DataFrame against the declared schema of its target table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit

from tallyhouse.schema import Layout


class ContractError(ValueError):
    """Raised when a DataFrame violates its target table's data contract."""


class ColumnCheckResult(NamedTuple):
    """The schema check result for one column: ok, missing, extra or wrong_type."""

    column_name: str
    declared_type: str | None
    found_type: str | None
    verdict: str


def compare_schema(df: DataFrame, expected: Layout) -> list[ColumnCheckResult]:
    """Return one result per expected or actual column, ignoring column order and nullability."""
    actual = dict(df.dtypes)

    def check_column(name: str) -> str:
        if name not in actual:
            return "missing"
        if name not in expected:
            return "extra"
        return "ok" if actual[name] == expected[name] else "wrong_type"

    return [
        ColumnCheckResult(
            name, expected.get(name), actual.get(name), check_column(name)
        )
        for name in {**expected, **actual}
    ]


def validate_schema(df: DataFrame, expected: Layout, table_name: str) -> None:
    """Raise on column name or type mismatches, since Spark would silently cast on insert."""
    errors = [
        f"{result.column_name} is declared as {result.declared_type or 'nothing'}"
        f" and found as {result.found_type or 'nothing'}"
        for result in compare_schema(df, expected)
        if result.verdict != "ok"
    ]
    if errors:
        raise ContractError(f"Refusing to write {table_name}: {'; '.join(errors)}.")


def validate_string_length(df: DataFrame, max_length: int, table_name: str) -> None:
    """Raise if any string exceeds ``max_length`` code points. This triggers a scan of ``df``."""
    lengths = [length(name) for name, dtype in df.dtypes if dtype == "string"]
    if lengths and df.filter(greatest(lit(0), *lengths) > max_length).count():
        raise ContractError(
            f"Refusing to write {table_name}: text is over {max_length} characters."
        )
