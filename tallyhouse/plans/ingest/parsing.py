"""Parse CSV lines by position into typed sales rows, with a rejection reason for invalid lines."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, isnull, length, size, transform, when

from tallyhouse.functions import csv_text
from tallyhouse.schema import SALES, TEXT_WIDTH

# The rejection reason for an invalid field, keyed by column type.
_REJECT_REASON_BY_TYPE = {
    "string": "too_long",
    "date": "bad_date",
    "bigint": "bad_integer",
    "double": "bad_number",
}


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Fields after the sales columns are required but not loaded.

    A ``lenient`` dialect also accepts only these known variants from other exports: semicolon
    delimiters in a line without commas, ``dd.MM.yyyy`` dates, a dollar sign before an amount,
    and thousands separators in the units.
    """

    field_count: int = 12
    lenient: bool = False

    def __post_init__(self) -> None:
        if self.field_count < len(SALES):
            raise ValueError(f"A line needs at least {len(SALES)} fields.")

    def fields(self, line: Column) -> Column:
        """Split a line into an array of fields."""
        fields = csv_text.split_record(line)
        if self.lenient:
            return when(line.contains(","), fields).otherwise(
                csv_text.split_record(line, ";")
            )
        return fields

    def value(self, column: str, text: Column) -> Column:
        """Parse the text as the given sales column's type, returning null if empty or invalid."""
        match SALES[column]:
            case "date" if self.lenient:
                formats = (
                    csv_text.MONTH_FIRST,
                    csv_text.ISO,
                    csv_text.DAY_FIRST_DOTTED,
                )
                return csv_text.to_date(text, formats)
            case "date":
                return csv_text.to_date(text)
            case "bigint" if self.lenient and column == "units_sold":
                return csv_text.to_integer(csv_text.strip_thousands_separators(text))
            case "bigint":
                return csv_text.to_integer(text)
            case "double" if self.lenient:
                return csv_text.to_number(csv_text.strip_dollar_sign(text))
            case "double":
                return csv_text.to_number(text)
            case _:
                return when(length(text).between(1, TEXT_WIDTH), text)


STANDARD_DIALECT = Dialect()


def parse_lines(lines: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Parse ``line_text`` into the sales columns and add ``reason`` and ``bad_column``.

    ``reason`` is null for a valid line. Otherwise it is ``field_count``, or the error for the
    leftmost non-empty field that fails to parse.
    """
    raw_fields = {name: get("_fields", position) for position, name in enumerate(SALES)}
    # Wrapping each conversion in ``transform`` excludes it from whole-stage codegen. One generated
    # method with all eleven is too large for the JIT compiler and runs three times slower.
    values = {
        name: transform(array(text), partial(dialect.value, name))[0]
        for name, text in raw_fields.items()
    }
    parsed = lines.withColumn("_fields", dialect.fields(col("line_text"))).withColumns(
        values
    )
    wrong_field_count = size("_fields") != dialect.field_count
    reason = when(wrong_field_count, "field_count")
    bad_column = when(wrong_field_count, None)
    for name, text in raw_fields.items():
        parse_failed = isnull(name) & (text != "")
        reason = reason.when(parse_failed, _REJECT_REASON_BY_TYPE[SALES[name]])
        bad_column = bad_column.when(parse_failed, name)
    return parsed.withColumns({"reason": reason, "bad_column": bad_column}).drop(
        "_fields"
    )
