"""Select the latest row, or the latest batch of rows, for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.literals import quoted
from tillbook.operators.columns import summarise
from tillbook.operators.joins import skew_join


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, with nulls sorting lowest.

    This uses an aggregate rather than a ranking window, so each task shuffles only one row per key
    and hot keys cause no skew. Null keys are grouped like any other value.
    """
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest_expr = (
        f"max_by(struct({value_columns}), struct({', '.join(map(quoted, order_by))}))"
    )
    return summarise(df, keys, _newest=latest_expr).selectExpr(
        *map(quoted, keys), "_newest.*"
    )


def get_latest_batch(
    df: DataFrame, keys: Sequence[str], batch_column: str
) -> DataFrame:
    """Return all rows with the maximum ``batch_column`` value for their key. Rows with a null key are dropped."""
    latest_batches = summarise(
        df, keys, **{batch_column: f"max({quoted(batch_column)})"}
    )
    return skew_join(df, latest_batches, [*keys, batch_column], "left_semi")
