"""Manager history per business, built from daily snapshots and the manually maintained spans that predate them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal
from tillbook.functions.periods import to_date
from tillbook.operators.columns import derive, project, union_by_name
from tillbook.operators.latest import get_latest_per_key
from tillbook.operators.spans import (
    build_spans_from_days,
    split_into_disjoint_spans,
    build_timeline,
    join_spans_as_of,
)
from tillbook.sources.inputs import Inputs

# Maps each kind of manually maintained span to the snapshot column that continues its history.
ROLES = {
    "manager": "partner_manager_name",
    "secondary": "partner_manager_name_secondary",
}
MANAGER_NAME_COLUMNS = tuple(ROLES.values())


def get_latest_daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per business and day, with that day as ``valid_from``."""
    dated_snapshots = project(
        snapshots,
        "bid",
        "id",
        "loaded_at",
        *MANAGER_NAME_COLUMNS,
        valid_from=to_date("loaded_at"),
    )
    return get_latest_per_key(
        dated_snapshots.filter("bid IS NOT NULL"),
        ["bid", "valid_from"],
        ["loaded_at", "id"],
    )


def build_manager_spans(snapshots: DataFrame) -> DataFrame:
    """Build numbered validity spans per business, starting a new span whenever either manager changes."""
    return build_spans_from_days(
        get_latest_daily_snapshots(snapshots), "bid", MANAGER_NAME_COLUMNS
    )


def build_role_timeline(
    history: DataFrame, snapshot_spans: DataFrame, kind: str
) -> DataFrame:
    """Merge manual and snapshot spans into one timeline per business for the 'manager' or 'secondary' role."""
    manual_spans = history.filter(f"kind = {literal(kind)}")
    span_dfs = [
        project(
            manual_spans,
            "bid",
            manager="holder",
            valid_from="startdate",
            valid_to="enddate",
        ),
        project(snapshot_spans, "bid", "valid_from", "valid_to", manager=ROLES[kind]),
    ]
    return build_timeline(union_by_name(span_dfs), "bid", "manager")


def with_holders(
    df: DataFrame,
    date_col: str,
    history: DataFrame,
    *kinds: str,
    open_end: date | None = None,
) -> DataFrame:
    """Join the manually maintained history on ``bid`` as of ``date_col``, adding one holder column per span kind.

    Each distinct holder produces a row. Overlapping spans of the same holder produce one row, whose
    ``weight`` is the number of span combinations it represents. Open-ended spans are valid until
    ``open_end``, or indefinitely if it is None.
    """
    spans = project(
        history,
        "bid",
        "kind",
        "holder",
        valid_from="startdate",
        valid_to=f"coalesce(enddate, {literal(open_end)})",
    )
    for kind in kinds:
        disjoint_spans = split_into_disjoint_spans(
            spans.filter(f"kind = {literal(kind)}"), ["bid", "holder"]
        )
        df = join_spans_as_of(
            df,
            disjoint_spans.withColumnsRenamed(
                {"holder": kind, "span_count": f"_{kind}"}
            ),
            "bid",
            date_col,
        )
    count_cols = [f"_{kind}" for kind in kinds]
    return derive(
        df, weight=" * ".join(f"coalesce({count_col}, 1)" for count_col in count_cols)
    ).drop(*count_cols)


def manager_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily manager snapshots into validity spans."""
    return build_manager_spans(Inputs(spark, data_dir).table("manager_snapshots"))


def primary_managers_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full primary manager history of each business."""
    history = Inputs(spark, data_dir).table("business_history")
    return build_role_timeline(history, manager_history(spark, data_dir), "manager")


def secondary_managers_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full secondary manager history of each business."""
    history = Inputs(spark, data_dir).table("business_history")
    return build_role_timeline(history, manager_history(spark, data_dir), "secondary")
