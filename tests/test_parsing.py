"""Tests for CSV parsing. The malformed lines in this module are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions.csv_text import split_record
from tallyhouse.plans.ingest.parsing import STANDARD_DIALECT, Dialect, parse_lines
from tests.samples import make_csv_line, lines

LENIENT_DIALECT = Dialect(lenient=True)

VALID_FIELDS = [
    ("country", '"Korea, ""South"""', 'Korea, "South"'),
    ("country", " spaced ", " spaced "),
    ("country", '""', None),
    ("country", "𝔸" * 255, "𝔸" * 255),
    ("order_date", " 3/7/2021 ", date(2021, 3, 7)),
    ("order_date", '"02/29/2020"', date(2020, 2, 29)),
    ("order_date", "0001-01-01", date(1, 1, 1)),
    ("order_id", "-9223372036854775808", -(2**63)),
    ("order_id", "+007", 7),
    ("units_sold", "", None),
    ("unit_price", " -1.5E+2 ", -150.0),
    ("unit_price", ".5", 0.5),
]
OTHER_DIALECT_FIELDS = [
    ("ship_date", "23.11.2020", date(2020, 11, 23)),
    ("units_sold", '"-1,234,567"', -1_234_567),
    ("unit_cost", " $4.50", 4.5),
]
INVALID_FIELDS = {
    ("region", "too_long"): ["x" * 256],
    ("order_date", "bad_date"): [
        "2/29/2021",
        "23/11/2020",
        "2021-3-7",
        "2021",
        "0000-01-01",
        " ",
    ],
    ("ship_date", "bad_date"): ["31.02.2020", "1.2.2020", "2021-03-07T10:00", "3/7/21"],
    ("order_id", "bad_integer"): [
        "9223372036854775808",
        "1.0",
        "١٢",
        "1\t",
        "1\u0085",
        '"1,234"',
    ],
    ("units_sold", "bad_integer"): ['"12,34"', "1e3", " "],
    ("unit_price", "bad_number"): ["NaN", "Infinity", "1e999", "1d", "0x1p3", "."],
    ("unit_cost", "bad_number"): ["$", "$ 4", "$$4"],
}


def read(spark, csv_lines, dialect=STANDARD_DIALECT):
    return parse_lines(lines(spark, csv_lines), dialect).orderBy("line_no").collect()


@pytest.mark.parametrize(
    ("dialect", "cases"),
    [
        (STANDARD_DIALECT, VALID_FIELDS),
        (LENIENT_DIALECT, VALID_FIELDS + OTHER_DIALECT_FIELDS),
    ],
)
def test_parses_valid_fields(spark, dialect, cases):
    rows = read(
        spark, [make_csv_line(**{column: text}) for column, text, _ in cases], dialect
    )
    for row, (column, text, expected) in zip(rows, cases, strict=True):
        assert (row.reason, row[column]) == (None, expected), text


def test_standard_dialect_rejects_other_formats(spark):
    csv_lines = [
        make_csv_line(**{column: text}) for column, text, _ in OTHER_DIALECT_FIELDS
    ]
    assert all(
        row.reason
        for row in read(spark, [*csv_lines, make_csv_line().replace(",", ";")])
    )


@pytest.mark.parametrize("dialect", [STANDARD_DIALECT, LENIENT_DIALECT])
def test_invalid_fields_report_column_and_reason(spark, dialect):
    cases = [
        (*error, text)
        for error, invalid_values in INVALID_FIELDS.items()
        for text in invalid_values
    ]
    rows = read(
        spark, [make_csv_line(**{column: text}) for column, _, text in cases], dialect
    )
    for row, (column, reason, text) in zip(rows, cases, strict=True):
        assert (row.bad_column, row.reason) == (column, reason), text


def test_reports_first_invalid_column(spark):
    (row,) = read(spark, [make_csv_line(order_id="x", unit_cost="y")])
    assert row.bad_column == "order_id"


def test_field_count_must_match_dialect(spark):
    csv_lines = [
        "",
        make_csv_line()[:-1],
        make_csv_line(note="a,b"),
        make_csv_line(country='"unclosed', order_id="x"),
    ]
    assert {(row.reason, row.bad_column) for row in read(spark, csv_lines)} == {
        ("field_count", None)
    }
    assert read(spark, csv_lines, Dialect(field_count=11))[1].reason is None
    with pytest.raises(ValueError, match="at least 11"):
        Dialect(field_count=10)


def test_accepts_long_values_and_unclosed_quotes_in_notes(spark):
    notes = [
        '"' + 'say ""so"", ' * 50_000 + '"',
        '"unclosed, to the end',
        "x" * 500_000,
    ]
    assert [
        row.reason for row in read(spark, [make_csv_line(note=note) for note in notes])
    ] == [None] * 3


_FIELD_STRATEGY = st.text(st.sampled_from('a ,;"\\é\t\u2028'), max_size=6)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(_FIELD_STRATEGY, min_size=1, max_size=5), min_size=10, max_size=40
    )
)
def test_split_record_round_trips_quoted_csv(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = lines(spark, buffer.getvalue().split("\n")[:-1])
    assert [
        row[0] for row in lines_df.select(split_record(col("line_text"))).collect()
    ] == records
