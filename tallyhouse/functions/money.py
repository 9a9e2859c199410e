"""Money arithmetic that is deterministic regardless of row order and partitioning.

Prices are doubles, and floating-point sums are order-dependent. The resulting error could reorder
rankings, turn a zero total negative and cause false mismatches between marts. ``sum_money``
therefore sums whole cents as exact integers and uses floating point only for the remainder:
fractional cents, or the entire amount if its value in cents overflows a BIGINT.

Amounts are SQL expressions so that stored views and DataFrames share one definition.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    struct,
    try_subtract,
    try_sum,
    when,
)

REVENUE = "units_sold * unit_price"
PROFIT = "units_sold * (unit_price - unit_cost)"

# Absolute tolerance for comparing totals, regardless of their magnitude.
TOLERANCE = Decimal("0.01")

# Decimal types for exact prices and totals, respectively.
_EXACT_PRICE = "DECIMAL(18, 6)"
_EXACT = "DECIMAL(38, 6)"
# Suffix of the column that stores an amount's rounding error.
ROUNDING_SUFFIX = "_rounding"

# Relative differences below this threshold are treated as floating-point error.
_RELATIVE_TOLERANCE = 1e-13


def sum_money_sql(amount: str) -> str:
    """Return SQL that sums ``amount``, ignoring nulls. The sum is null if there are no values."""
    cents, remainder = _split_cents_sql(amount)
    total_cents = f"CAST(sum(CAST({cents} AS DECIMAL(20, 0))) AS DOUBLE)"
    return f"({total_cents} / 100 + sum({remainder}))"


def sum_money(amount: str) -> Column:
    """Return the ``sum_money_sql`` aggregate as a Column."""
    return expr(sum_money_sql(amount))


def to_cents(amount: str) -> Column:
    """Convert an amount to cents, dropping floating-point error but keeping fractional cents."""
    cents, remainder = _split_cents_sql(amount)
    return expr(f"{cents} + {remainder} * 100")


def whole_cents_sql(amount: str) -> str:
    """Return SQL for a ranking key rounded to whole cents, so fractional cents don't break ties."""
    return f"round(({amount}) * 100)"


def whole_cents(amount: str) -> Column:
    """Return the ``whole_cents_sql`` ranking key as a Column."""
    return expr(whole_cents_sql(amount))


def margin_sql(profit: str, revenue: str) -> str:
    """Return SQL for profit as a percentage of revenue, which is null when revenue is zero."""
    return f"try_divide({profit}, {revenue}) * 100"


def line_amounts() -> list[Column]:
    """Return per-row ``revenue`` and ``profit`` columns. A null cost makes only profit null."""
    return [expr(REVENUE).alias("revenue"), expr(PROFIT).alias("profit")]


def decimal_price_sql(price: str) -> str:
    """Return SQL that casts a price to decimal, yielding null on overflow."""
    return f"try_cast({price} AS {_EXACT_PRICE})"


def rounding_error_sql(amount: str, units: str, exact_price: str) -> str:
    """Return SQL for the exact sum of units times price, minus the aggregated ``amount``.

    The result is null if a product or the sum overflows the decimal type.
    """
    product = f"try_multiply({units}, {exact_price})"
    no_overflow = f"count({product}) = count({units}, {exact_price})"
    exact_sum = (
        f"if({no_overflow}, if(count({product}) > 0, try_sum({product}), 0), NULL)"
    )
    return f"try_subtract({exact_sum}, try_cast({amount} AS {_EXACT}))"


def grand_total(df: DataFrame, amount: str) -> Column:
    """Aggregate an amount column into the struct that ``totals_match`` compares.

    Doubles lose cent precision for very large amounts, so the amounts are also summed as decimals.
    Each amount's rounding error is added back if ``df`` has the corresponding column.
    """
    rounding_error = (
        amount + ROUNDING_SUFFIX if amount + ROUNDING_SUFFIX in df.columns else "0"
    )
    exact_amount = expr(f"try_add(try_cast({amount} AS {_EXACT}), {rounding_error})")
    exact_sum = when(count(exact_amount) == count(amount), try_sum(exact_amount))
    return struct(sum_money(amount).alias("amount"), exact_sum.alias("exact"))


def totals_match(left: Column, right: Column) -> Column:
    """Check whether two grand totals are within tolerance. Null totals count as a match.

    Totals that overflow the decimal's 32 integer digits are compared as doubles, using a relative
    tolerance.
    """
    decimal_match = F.abs(try_subtract(left["exact"], right["exact"])) <= TOLERANCE
    double_match = (
        F.abs(left["amount"] - right["amount"])
        <= F.abs(left["amount"]) * _RELATIVE_TOLERANCE
    )
    return coalesce(decimal_match, double_match, lit(True))


def _split_cents_sql(amount: str) -> tuple[str, str]:
    """Return SQL for an amount's whole cents and remainder. A null amount has a null remainder."""
    cents = f"coalesce(try_cast(rint(({amount}) * 100) AS BIGINT), 0)"
    remainder = f"({amount}) - {cents} / 100"
    return (
        cents,
        f"if(abs({remainder}) < abs({amount}) * {_RELATIVE_TOLERANCE}, 0, {remainder})",
    )
