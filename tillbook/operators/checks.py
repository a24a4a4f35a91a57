"""Declarative data quality checks for any table: row-level rules, key constraints and freshness."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.functions.literals import literal, is_in, quoted
from tillbook.functions.periods import Period, to_date
from tillbook.operators.columns import derive, create_literal_df, project, summarise
from tillbook.operators.joins import collapse_duplicates


@dataclass(frozen=True)
class Rule:
    """A named check on a column. A row fails if ``condition`` is false; a null result passes."""

    test: str
    column: str
    condition: str

    @property
    def broken(self) -> str:
        return f"({self.condition}) IS FALSE"


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule("not_null", column, f"{quoted(column)} IS NOT NULL")


def accepted_values(
    column: str, values: Iterable, test: str = "accepted_values"
) -> Rule:
    """Require the column to be one of ``values``."""
    return Rule(test, column, is_in(quoted(column), values))


def at_least(column: str, minimum: int, test: str = "accepted_range") -> Rule:
    """Require the column to be greater than or equal to ``minimum``."""
    return Rule(test, column, f"{quoted(column)} >= {literal(minimum)}")


def count_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count failures in a single pass, returning one (column_name, test, failing_rows) row per rule."""
    count_structs = ", ".join(
        f"struct({literal(rule.column)} AS column_name, {literal(rule.test)} AS test, "
        f"count_if({rule.broken}) AS failing_rows)"
        for rule in rules
    )
    return summarise(df, [], tallies=f"array({count_structs})").selectExpr(
        "inline(tallies)"
    )


def list_failures(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    """Return one row per rule violation, with the row's keys, the ``test`` and the value ``found``."""
    result_structs = ", ".join(
        f"struct({literal(rule.test)} AS test, {quoted(rule.column)} AS found, {rule.broken} AS broken)"
        for rule in rules
    )
    invalid_df = df.filter(" OR ".join(rule.broken for rule in rules))
    return (
        invalid_df.selectExpr(*map(quoted, keys), f"inline(array({result_structs}))")
        .filter("broken")
        .drop("broken")
    )


def find_key_violations(df: DataFrame, column: str) -> DataFrame:
    """Return one (test, key_value, row_count) row per duplicate key value, plus one for any null keys."""
    violations = collapse_duplicates(
        project(df, value=quoted(column)), "row_count"
    ).filter("value IS NULL OR row_count > 1")
    return violations.selectExpr(
        "IF(value IS NULL, 'not_null', 'unique') AS test",
        "CAST(value AS string) AS key_value",
        "row_count",
    )


def summarise_key_quality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the total, null and duplicate counts for a single-column or composite key."""
    has_null = "(" + " OR ".join(f"{quoted(name)} IS NULL" for name in columns) + ")"
    is_duplicate = f"NOT {has_null} AND _copies > 1"
    return summarise(
        collapse_duplicates(project(df, *columns), "_copies"),
        [],
        row_count="coalesce(sum(_copies), 0)",
        null_rows=f"coalesce(sum(_copies) FILTER (WHERE {has_null}), 0)",
        repeated_keys=f"count_if({is_duplicate})",
        repeated_rows=f"coalesce(sum(_copies) FILTER (WHERE {is_duplicate}), 0)",
    )


def count_rows_per_day(df: DataFrame, time_column: str, period: Period) -> DataFrame:
    """Return the ``row_count`` and an ``is_missing`` flag for every ``day`` in the period."""
    daily_counts = collapse_duplicates(
        project(
            df.filter(period.holds(quoted(time_column))),
            day=to_date(quoted(time_column)),
        ),
        "row_count",
    )
    calendar = create_literal_df(
        df.sparkSession, [(day,) for day in period.days()], "day date"
    )
    return derive(
        calendar.join(daily_counts, "day", "left"),
        row_count="coalesce(row_count, 0)",
        is_missing="row_count IS NULL",
    )
