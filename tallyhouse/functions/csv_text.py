"""Strict CSV parsing that returns null for invalid values instead of raising.

Spark's CSV reader pads short records, and its casts accept ``NaN``, ``1d`` or a bare year as a
date. Reporting which lines are malformed, and why, requires stricter rules.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)


class DateFormat(NamedTuple):
    """A date regex and the replacement that reorders its groups as year-month-day."""

    pattern: str
    as_iso: str


MONTH_FIRST = DateFormat(r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", "$3-$1-$2")
ISO = DateFormat(r"^\d{4}-\d{2}-\d{2}\z", "$0")
DAY_FIRST_DOTTED = DateFormat(r"^(\d{2})\.(\d{2})\.(\d{4})\z", "$3-$2-$1")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_INTEGER = r"^[+-]?\d++\z"
_DECIMAL = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_GROUPED_INTEGER = r"^ *[+-]?\d{1,3}(?:,\d{3})++ *\z"


def split_record(line: Column, separator: str = ",") -> Column:
    """Split a CSV record into unquoted fields. An unclosed quote runs to the end of the line."""

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, f'^"({_QUOTED_CONTENT})"?', "$1")
        unescaped = replace(unquoted, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    sep_re = re.escape(separator)
    field_re = f'{sep_re}((?:"{_QUOTED_CONTENT}"?)?[^{sep_re}]*+)'
    fields = regexp_extract_all(concat(lit(separator), line), lit(field_re), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, sep_re)
    )


def to_date(text: Column, formats: Sequence[DateFormat] = (MONTH_FIRST, ISO)) -> Column:
    """Parse a valid calendar date in any of the given formats."""
    text = trim(text)
    iso_dates = [
        when(text.rlike(fmt.pattern), regexp_replace(text, *fmt)) for fmt in formats
    ]
    is_year_zero = text.contains("0000")
    return when(~is_year_zero, coalesce(*iso_dates).try_cast("date"))


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    text = trim(text)
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    text = trim(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def strip_dollar_sign(text: Column) -> Column:
    """Strip one leading dollar sign if it directly precedes the value."""
    return regexp_replace(text, r"^ *\$(?=[^ ])", "")


def strip_thousands_separators(text: Column) -> Column:
    """Strip commas from a correctly grouped integer, leaving other text unchanged."""
    return when(text.rlike(_GROUPED_INTEGER), replace(text, lit(","))).otherwise(text)
