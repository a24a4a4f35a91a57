"""Diagnostics for input data issues that silently duplicate, drop or misstate report rows."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal
from tillbook.functions.money import cast_as_total, or_zero
from tillbook.functions.parsing import MONEY_TYPE, parse_formatted_number
from tillbook.functions.periods import to_date
from tillbook.operators.columns import derive, project, union_by_name, summarise
from tillbook.operators.spans import find_overlaps
from tillbook.plans import mastercard_return, scheme_returns, visa_return
from tillbook.sources import settlement
from tillbook.sources.delimited import get_parse_errors
from tillbook.sources.inputs import Inputs
from tillbook.sources.sheets import SHEETS, decode_sheets, read_sheet_files


def find_rate_gaps(
    postings: DataFrame, classes: DataFrame, jurisdictions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Find days and currencies whose EUR rates would misstate a return, with the ``problem`` and affected volumes.

    The ``rates`` column counts distinct EUR rates, including null. With multiple rates, both returns count a payment
    once per rate. With none, the Mastercard return drops it. If the only rate is null, its EUR amount is null.
    """
    dimensions = (
        "scheme",
        "transactiontype",
        "transactionstatus",
        "transactionclass",
        *scheme_returns.COUNTRY_COLUMNS,
    )
    payments = derive(
        postings, day=to_date("postingtime"), currency="transactioncurrency"
    )
    volumes = summarise(
        payments.filter(
            f"({visa_return.IS_REPORTED}) OR ({mastercard_return.IS_REPORTED})"
        ),
        ["day", "currency", *dimensions],
        posting_count="count(*)",
        amount_gbp="sum(transactionamountgbp)",
    )
    # Deduplicate so that duplicate class or country lookup keys don't inflate the affected volumes.
    mastercard_volumes = (
        mastercard_return.get_in_scope_postings(volumes, classes, jurisdictions)
        .select(*volumes.columns)
        .distinct()
    )
    reported_volumes = summarise(
        union_by_name([volumes.filter(visa_return.IS_REPORTED), mastercard_volumes]),
        ["day", "currency"],
        posting_count="sum(posting_count)",
        amount_gbp=cast_as_total("sum(amount_gbp)"),
    )
    eur_rates = project(
        rates.filter("upper(to_currency) = 'EUR'"),
        "rate",
        day="rate_date",
        currency="from_currency",
    )
    rate_counts = summarise(
        eur_rates.distinct(),
        ["day", "currency"],
        rates="count(*)",
        filled="count(rate)",
    )
    classified = derive(
        reported_volumes.join(rate_counts, ["day", "currency"], "left"),
        rates=or_zero("rates"),
        problem="""CASE
            WHEN rates IS NULL THEN 'MISSING'
            WHEN rates > 1 THEN 'CONFLICTING'
            WHEN filled = 0 THEN 'EMPTY'
        END""",
    )
    return classified.filter("problem IS NOT NULL").drop("filled")


def find_unbalanced_records(summary: DataFrame) -> DataFrame:
    """Return settlement summary records whose printed total (e.g. 80.02DB) does not equal credit minus debit."""
    magnitude = parse_formatted_number(
        r"regexp_replace(total_amount, r'(CR|DB)\z', '')", MONEY_TYPE
    )
    records = project(
        summary,
        "path",
        "line_no",
        "name",
        "credit_amount",
        "debit_amount",
        printed_total=cast_as_total(
            f"IF(endswith(total_amount, 'DB'), -1, 1) * {magnitude}"
        ),
    )
    difference = cast_as_total(
        f"{or_zero('printed_total')} - {or_zero('credit_amount')} + {or_zero('debit_amount')}"
    )
    return derive(records, difference=difference).filter("difference != 0")


def overlapping_history_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List overlapping history intervals of the same business and kind, which cause revenue to be double-counted."""
    history = Inputs(spark, data_dir).table("business_history")
    return find_overlaps(
        project(history, "bid", "kind", valid_from="startdate", valid_to="enddate"),
        ["bid", "kind"],
    )


def euro_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing and conflicting EUR rates, which drop or duplicate payments in the scheme returns."""
    inputs = Inputs(spark, data_dir)
    lookups = map(inputs.lookup, ("transaction_classes", "jurisdictions"))
    return find_rate_gaps(inputs.table("postings"), *lookups, inputs.table("fx_rates"))


def unbalanced_settlement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List settlement summary records that don't balance, e.g. because the printed report omits an amount."""
    records = settlement.decode_records(
        settlement.report_pieces(Inputs(spark, data_dir).deliveries(*settlement.FEEDS))
    )
    return find_unbalanced_records(
        settlement.build_report_table(records, settlement.SUMMARY_REPORT)
    )


def faulty_sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records from all CSV feeds that loads and reports reject, so that senders can correct them."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        get_parse_errors(
            decode_sheets(read_sheet_files(inputs, feed), feed)
        ).selectExpr(f"{literal(feed)} AS feed", "*")
        for feed in SHEETS
    )
