"""Daily exchange rate lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.literals import is_in_ignore_case
from tillbook.functions.periods import to_date
from tillbook.operators.columns import project


def with_rate(
    df: DataFrame,
    rates: DataFrame,
    currency_column: str,
    to_currency: str,
    date_column: str,
    *,
    exact_case: bool = False,
    how: str = "left",
) -> DataFrame:
    """Add the exchange ``rate`` from ``currency_column`` to ``to_currency`` for the date in ``date_column``.

    There is no fallback to an earlier date, and duplicate rates produce duplicate output rows.
    """
    target_rates = rates.filter(is_in_ignore_case("to_currency", [to_currency]))
    target_rates = project(
        target_rates, "rate", _day="rate_date", _from="from_currency"
    )
    same_currency = (
        f"{currency_column} = _from"
        if exact_case
        else f"lower({currency_column}) = lower(_from)"
    )
    return df.join(
        target_rates, F.expr(f"{same_currency} AND {to_date(date_column)} = _day"), how
    ).drop("_day", "_from")
