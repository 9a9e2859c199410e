"""Building blocks for declaring data quality check suites."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators import checks as find


@dataclass(frozen=True)
class Check:
    """A named check on one relation. Each row returned by ``violations`` counts as one failure.

    ``violations`` receives the relation, followed by those named in ``needs``. Row-level checks
    also provide their ``rule`` as SQL, so that all such checks on a relation share one scan.
    Relationship checks set ``foreign_key``, so that several can share that scan too. If
    ``summaries`` has a function for a relation, its result is passed in place of the relation and
    is computed once for all checks that use it.
    """

    name: str
    violations: Callable[..., DataFrame]
    needs: tuple[str, ...] = ()
    rule: str | None = None
    foreign_key: str | None = None
    summaries: Mapping[str, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )


Suite = Mapping[str, Sequence[Check]]

NOT_EMPTY = Check("not_empty", find.emptiness)


def row_rule(name: str, rule: str) -> Check:
    """Create a check that fails for each row where the SQL condition is false."""
    return Check(name, lambda df: find.find_rule_violations(df, expr(rule)), rule=rule)


def not_null(*columns: str) -> list[Check]:
    """Create a not-null check for each column."""
    return [
        row_rule(f"not_null_{column}", f"{column} IS NOT NULL") for column in columns
    ]


def in_range(column: str, bound: str) -> Check:
    """Create a check that the column's values satisfy a bound such as ``>= 0``."""
    return row_rule(f"range_{column}", f"{column} {bound}")


def unique(column: str) -> Check:
    """Create a check that the column's non-null values are unique."""
    return Check(f"unique_{column}", partial(find.repeated_values, column=column))


def unique_combination(*columns: str) -> Check:
    """Create a check that the column combination is unique, treating nulls as equal."""
    return Check(
        "unique_combination", partial(find.repeated_combinations, columns=columns)
    )


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Create a check that every non-null value is in ``values``."""
    violations = partial(find.unaccepted_values, column=column, accepted=values)
    return Check(f"accepted_{column}", violations)


def relationship(column: str, parent: str, parent_key: str) -> Check:
    """Create a foreign key check that every non-null value exists in the parent relation."""
    return Check(
        f"relationship_{column}",
        lambda df, parent_df: find.find_orphan_rows(df, column, parent_df, parent_key),
        needs=(parent,),
        foreign_key=column,
    )
