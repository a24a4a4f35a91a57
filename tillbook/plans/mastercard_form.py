"""The quarterly Mastercard return, laid out to match the submission form line for line."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.functions.money import cast_as_total
from tillbook.functions.periods import Period, previous_quarter
from tillbook.operators.columns import (
    derive,
    create_literal_df,
    project,
    union_by_name,
    summarise,
)
from tillbook.plans import mastercard_return
from tillbook.plans.mastercard_return import DOMESTIC, OUTSIDE_REGION, WITHIN_REGION
from tillbook.sources.inputs import Inputs

# A form line: its caption and the name of the metric it shows, if any.
Line = tuple[str, str | None]

_BLANK: Line = ("", None)

# Every POS terminal is reported as accepting chip, PIN and contactless payments, so four lines share one metric.
_ACCEPTANCE: list[Line] = [
    ("Acceptance", None),
    ("Places that pay out cash", None),
    ("Branches", None),
    ("Cash machines", None),
    ("Cash machines that read chips", None),
    ("Merchant network", None),
    ("Active merchants", "merchants"),
    ("Merchants gained", "new_merchants"),
    ("Merchants lost", "lost_merchants"),
    ("Active locations", "locations"),
    ("Locations gained", "new_locations"),
    ("Locations lost", "lost_locations"),
    ("Counter terminals", "pos_terminals"),
    ("Counter terminals that read chips", "pos_terminals"),
    ("Counter terminals that read chips and take a PIN", "pos_terminals"),
    ("Locations that take contactless payments", "pos_locations"),
    ("Terminals that take contactless payments", "pos_terminals"),
    ("Further kinds of location", None),
    ("Locations that take QR payments", None),
]


def _build_sheet_heading(programme: str, quarter: Period) -> list[Line]:
    quarter_label = f"{quarter.last.year} Q{quarter.last.month // 3}"
    return [
        ("Period and programme", None),
        (f"{quarter_label}, {programme}", None),
        _BLANK,
    ]


def _build_volume_block(funding_type: str, activity: str) -> list[Line]:
    return [
        (f"{funding_type.capitalize()} cards: {activity}", None),
        ("Domestic, own cards", None),
        ("Domestic, processed outside the scheme", None),
        *(
            (bucket, f"{funding_type}/{activity}/{bucket}")
            for bucket in (DOMESTIC, WITHIN_REGION, OUTSIDE_REGION)
        ),
        ("Total, left for the form to add up", None),
    ]


def _build_layout(quarter: Period) -> list[Line]:
    lines = [*_build_sheet_heading("acceptance", quarter), *_ACCEPTANCE]
    for funding_type in ("credit", "debit"):
        lines += [
            _BLANK,
            *_build_sheet_heading(f"{funding_type} acquiring in GBP", quarter),
        ]
        for activity in ("sales", "cash advances", "refunds"):
            lines += _build_volume_block(funding_type, activity)
    return lines


def fill_form(
    acceptance_counts: DataFrame, summary: DataFrame, quarter: Period
) -> DataFrame:
    """Populate the form's 72 lines, in order, from a quarter's acceptance counts and return summary.

    Lines with no transactions are left null rather than set to 0.
    """
    activity = "IF(lower(transactiontype) = 'refund', 'refunds', 'sales')"
    volumes = summarise(
        derive(
            summary,
            figure=f"concat_ws('/', lower(debit_credit), {activity}, reporting_bucket)",
        ),
        ["figure"],
        item_count="sum(transaction_count)",
        volume_gbp=cast_as_total("sum(amount_gbp)"),
    )
    metrics = union_by_name(
        [volumes, project(acceptance_counts, figure="metric", item_count="total")]
    )
    numbered_lines = [
        (line_no, *line) for line_no, line in enumerate(_build_layout(quarter), start=1)
    ]
    form = create_literal_df(
        acceptance_counts.sparkSession,
        numbered_lines,
        "line_no int, caption string, figure string",
    )
    return form.join(metrics, "figure", "left").drop("figure").orderBy("line_no")


def mastercard_quarterly_form(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fill in the Mastercard form for the last quarter that ended before the as-of date."""
    inputs = Inputs(spark, data_dir)
    quarter = previous_quarter(as_of)
    lines = mastercard_return.build_return_lines_from_inputs(
        inputs.table("postings").filter(quarter.holds("postingtime")), inputs
    )
    acceptance_counts = mastercard_return.mastercard_acceptance_counts(
        spark, data_dir, as_of
    )
    return fill_form(
        acceptance_counts, mastercard_return.summarise_return_lines(lines), quarter
    )
