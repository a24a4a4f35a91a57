"""Interchange reconciliation: compare Mastercard postings with the scheme's clearing records.

Acquirer reference numbers (ARNs) repeat on both sides, so the join is many-to-many and every match
counts. Identical matches are collapsed into one row with a ``copies`` count. Only the two row-level
reports expand the duplicates; the grouped report uses the count as a weight.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.defaults import AS_OF
from tillbook.functions.money import (
    cast_as_total,
    from_minor_units,
    or_zero,
    safe_divide,
    weighted_sum,
)
from tillbook.functions.payments import LATEST_POSTING_ORDER, SALE_TYPES, is_settled
from tillbook.functions.periods import Period, to_date, calendar_month, since_days_ago
from tillbook.operators.columns import (
    derive,
    derive_without_pushdown,
    project,
    union_by_name,
    summarise,
)
from tillbook.operators.joins import (
    skew_join,
    salted_join,
    collapse_duplicates,
    find_hot_keys,
    build_key_set,
    prefilter_by_key_sets,
    expand_duplicates,
)
from tillbook.operators.latest import get_latest_per_key
from tillbook.operators.packing import (
    pack_strings,
    summarise_packed,
    get_string_columns,
    unpack_strings,
)
from tillbook.session import run_concurrently
from tillbook.sources.clearing import (
    FULL_LAYOUT,
    REFUND_FEE,
    SALE_FEE,
    clearing_records,
)
from tillbook.sources.inputs import Inputs
from tillbook.storage.scratch import materialise

IS_RECONCILABLE = is_settled((*SALE_TYPES, "Refund"), scheme="Mastercard")
_IS_SALE = "lower(transactiontype) = 'sale'"
_IS_REFUND = "lower(transactiontype) = 'refund' AND arn IS NOT NULL"

# Amount and fee differences below these thresholds are attributed to rounding.
AMOUNT_TOLERANCE = "1"
FEE_TOLERANCE = "0.01"

CARD_CRITERIA = ("scheme", "afs", "productid", "productsubtype")
CLEARED_AMOUNTS = ("clearing_amount", "clearing_fee", "precise_fee")
POSTED_COLUMNS = (
    "transactiontype",
    "transactioncurrency",
    "regionality",
    "mcc",
    "merchantcountry",
    "transactionamount",
    "transactionamountgbp",
    "interchange",
    "interchangegbp",
)
RECORD_LOCATION_COLUMNS = ("path", "line_no")
RECORD_AMOUNTS = ("amount", "fee", "extended_indicator", "extended_fee")
RECORD_TERMS = ("currency_code", "rate_designator", "business_date", "settlement_date")
DETAIL_COLUMNS = (
    "datalakeid",
    "arn",
    "posted_on",
    *POSTED_COLUMNS,
    "productid",
    "afs",
    "intchg_rate_tier",
    *RECORD_LOCATION_COLUMNS,
    "rate_designator",
    "clearing_currency",
    *CLEARED_AMOUNTS,
    "business_days",
    "settlement_days",
    "reason",
)
GROUP_KEYS = (
    "reason",
    "posted_on",
    "transactiontype",
    "transactioncurrency",
    "clearing_currency",
    "intchg_rate_tier",
    "rate_designator",
    "productid",
    "afs",
    "regionality",
    "mcc",
    "merchantcountry",
    "business_days",
    "settlement_days",
)

# The scheme's classification codes for a payment, derived from its clearing record.
SCHEME_CODES = {
    "transaction_code": "int(processing_code div 10000)",
    "function_code": "function_code",
    "clearing_mcc": "mcc",
    "acceptor_country": "acceptor_country",
    "clearing_product": "clearing_product",
    "licensed_product": "licensed_product",
    "card_programme": "card_programme",
    "business_service_type": "business_service_type",
    "business_service_id": "business_service_id",
}


def _with_charges(
    transactions: DataFrame, captures: DataFrame, authorisations: DataFrame
) -> DataFrame:
    captured_transactions = skew_join(transactions, captures, "principalid", "inner")
    return skew_join(
        captured_transactions,
        project(authorisations, "principalid", *CARD_CRITERIA),
        "principalid",
    )


def get_criteria_and_charges(
    postings: DataFrame, captures: DataFrame, authorisations: DataFrame
) -> DataFrame:
    """Return each transaction's latest posting, once per capture, with its authorisation's card criteria."""
    posting_keys = project(
        postings, "transactionid", "principalid", *LATEST_POSTING_ORDER
    )
    return _with_charges(
        get_latest_per_key(posting_keys, ["transactionid"], LATEST_POSTING_ORDER),
        captures,
        authorisations,
    )


def match_refunds_to_sales(postings: DataFrame) -> DataFrame:
    """Return one row per refund ARN, with the latest sale of the refunded payment, if any."""
    sales = project(
        postings.filter(_IS_SALE),
        "tran_first_ref",
        "datalakeid",
        sale_arn="arn",
        sale_time="postingtime",
    )
    refunds = project(postings.filter(_IS_REFUND), "tran_first_ref", refund_arn="arn")
    order_columns = ["sale_time", "datalakeid"]
    # Most sales are never refunded. Filter them out in the aggregation stage to avoid shuffling them again.
    refunded_keys = refunds.select("tran_first_ref").distinct()
    latest_sales = get_latest_per_key(sales, ["tran_first_ref"], order_columns).join(
        refunded_keys, "tran_first_ref"
    )
    candidates = skew_join(refunds, latest_sales, "tran_first_ref")
    latest_matches = get_latest_per_key(
        candidates.drop("tran_first_ref"), ["refund_arn"], order_columns
    )
    return project(latest_matches, "refund_arn", "sale_arn", "sale_time")


def collapse_duplicate_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the reconciliation fields and ``extra_columns``, collapsing duplicates into a ``copies`` count.

    Records that include their file path and line number are already unique, so the aggregation is skipped.
    """
    projected = project(
        records, "arn", "fee_code", *RECORD_AMOUNTS, *RECORD_TERMS, *extra_columns
    )
    return (
        derive(projected, copies="1L")
        if set(RECORD_LOCATION_COLUMNS) <= set(extra_columns)
        else collapse_duplicates(projected, "copies")
    )


def _with_refunds(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Join each clearing record to the refunds of the sale it references.

    Only refund records cleared under a sale's ARN get a row per ``refund_arn``. The rest get a ``refunds`` count.
    """
    refund_arns = project(refunds, "refund_arn", wanted="'each ' || sale_arn")
    refund_counts = collapse_duplicates(
        project(refunds, wanted="'number ' || sale_arn"), "refunds"
    )
    keyed_records = derive(
        records,
        wanted=f"IF(fee_code = {REFUND_FEE} AND posted_as = 'sale', 'each ', 'number ') || arn",
    )
    return salted_join(
        keyed_records,
        union_by_name([refund_arns, refund_counts]),
        "wanted",
        bool(find_hot_keys(refunds, "sale_arn")),
    ).drop("wanted")


def rekey_clearing_records(
    records: DataFrame, refunds: DataFrame, postings: DataFrame
) -> DataFrame:
    """Add the matching posting's ARN and the scaled, signed amounts to each clearing record.

    The scheme clears most refunds under the original sale's ARN, but they are posted under their
    own. ``records`` comes from ``collapse_duplicate_records``. ``refunds`` comes from
    ``match_refunds_to_sales`` and is read more than once.
    """
    posting_types = project(
        postings.filter(IS_RECONCILABLE), "arn", posted_as="lower(transactiontype)"
    )
    sign = f"CASE fee_code WHEN {SALE_FEE} THEN 1 WHEN {REFUND_FEE} THEN -1 END"
    fee = from_minor_units(f"({sign} * fee)")
    rekeyed = derive(
        _with_refunds(
            skew_join(records, collapse_duplicates(posting_types, "postings"), "arn"),
            refunds,
        ),
        correct_arn=f"""CASE fee_code
            WHEN {SALE_FEE} THEN arn
            WHEN {REFUND_FEE} THEN IF(posted_as = 'refund', arn, refund_arn)
        END""",
        clearing_amount=from_minor_units("amount"),
        clearing_fee=fee,
        precise_fee=f"CAST(IF(extended_indicator = 1, {sign} * extended_fee * 0.000001, {fee}) AS decimal(18,6))",
        copies="copies * coalesce(postings, 1) * coalesce(refunds, 1)",
    )
    return rekeyed.drop(
        *RECORD_AMOUNTS, "posted_as", "postings", "refund_arn", "refunds"
    )


def reconcile(
    postings: DataFrame,
    records: DataFrame,
    refunds: DataFrame,
    captures: DataFrame,
    authorisations: DataFrame,
    currency_codes: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Join each settled Mastercard posting to its clearing record and add the ``reason`` for any difference.

    ``records`` comes from ``collapse_duplicate_records`` and ``refunds`` from ``match_refunds_to_sales``;
    both are read more than once. ``period`` filters the reported postings, but their matches may fall outside it.
    """
    report_filter = (
        IS_RECONCILABLE
        if period is None
        else f"{period.holds('postingtime')} AND {IS_RECONCILABLE}"
    )
    transactions = summarise(
        postings,
        ["transactionid"],
        principalid=f"max_by(principalid, struct({', '.join(LATEST_POSTING_ORDER)}))",
        is_reported=f"bool_or({report_filter})",
    ).filter("is_reported")
    captured_transactions = _with_charges(
        transactions,
        collapse_duplicates(project(captures, "principalid"), "captures"),
        authorisations,
    )
    rate_tiers = collapse_duplicates(
        project(authorisations, "transactionid", "intchg_rate_tier"), "authorisations"
    )
    rekeyed = rekey_clearing_records(records, refunds, postings)
    rekeyed = rekeyed.withColumnRenamed("arn", "clearing_arn").withColumnRenamed(
        "correct_arn", "arn"
    )
    currencies = project(
        currency_codes,
        currency_code="try_cast(numeric_code AS int)",
        clearing_currency="alphabetic_code",
    )
    has_hot_payment, has_hot_arn = run_concurrently(
        postings.sparkSession,
        lambda df_and_key: bool(find_hot_keys(*df_and_key)),
        [(authorisations, "transactionid"), (records, "arn")],
    )

    id_columns = (
        ["datalakeid"] if set(RECORD_LOCATION_COLUMNS) <= set(records.columns) else []
    )
    df = postings.filter(report_filter)
    df = project(
        df,
        *id_columns,
        "transactionid",
        "arn",
        *POSTED_COLUMNS,
        posted_on=to_date("postingtime"),
    )
    string_columns = get_string_columns(df, POSTED_COLUMNS)
    df = pack_strings(df, string_columns)
    df = skew_join(
        df,
        project(captured_transactions, "transactionid", "productid", "afs", "captures"),
        "transactionid",
    )
    df = salted_join(df, rate_tiers, "transactionid", has_hot_payment)
    df = derive(df, postings="coalesce(captures, 1) * coalesce(authorisations, 1)")
    df = df.drop("transactionid", "captures", "authorisations")
    if has_hot_arn:
        df = summarise(df, df.drop("postings").columns, postings="sum(postings)")
    df = salted_join(df, rekeyed, "arn", has_hot_arn)
    return derive(
        unpack_strings(df.join(currencies, "currency_code", "left"), string_columns),
        business_days="datediff(business_date, posted_on)",
        settlement_days="datediff(settlement_date, posted_on)",
        reason=f"""CASE
            WHEN clearing_arn IS NULL THEN 'NOT_FOUND'
            WHEN transactioncurrency != clearing_currency THEN 'CURRENCY_NOT_MATCHED'
            WHEN abs(transactionamount - clearing_amount) < {AMOUNT_TOLERANCE}
                AND abs(interchange - clearing_fee) < {FEE_TOLERANCE} THEN 'ROUNDING'
            ELSE 'OTHERS'
        END""",
        copies="coalesce(copies, 1) * postings",
    )


def summarise_variances(
    reconciled: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Aggregate the output of ``reconcile`` in GBP, using each posting's own exchange rate.

    When a cleared total is zero, its variance is 1 rather than the full posted value.
    """

    def variance_expr(posted: str, cleared: str) -> str:
        return f"IF({cleared} = 0, 1, {posted} - {cleared})"

    gbp_exprs = {
        name: safe_divide(f"{name} * transactionamountgbp", "transactionamount")
        for name in CLEARED_AMOUNTS
    }
    totals = summarise_packed(
        derive_without_pushdown(
            reconciled, is_cleared="clearing_amount IS NOT NULL", **gbp_exprs
        ),
        keys,
        posting_count="sum(IF(transactionamount IS NULL, 0, copies))",
        clearing_count="sum(IF(is_cleared, copies, 0))",
        amount_gbp=cast_as_total(
            or_zero(weighted_sum("transactionamountgbp", "copies"))
        ),
        interchange_gbp=cast_as_total(
            or_zero(weighted_sum("interchangegbp", "copies"))
        ),
        **{
            f"{name}_gbp": cast_as_total(or_zero(weighted_sum(name, "copies")), 6)
            for name in CLEARED_AMOUNTS
        },
    )
    return derive(
        totals,
        precise_delta_gbp=cast_as_total("interchange_gbp - precise_fee_gbp", 6),
        count_variance=variance_expr("posting_count", "clearing_count"),
        amount_variance=cast_as_total(
            variance_expr("amount_gbp", "clearing_amount_gbp"), 6
        ),
        interchange_variance=cast_as_total(
            variance_expr("interchange_gbp", "clearing_fee_gbp"), 6
        ),
    )


def find_unmatched_records(records: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the clearing records that ``reconcile`` does not match to any posting, each with a ``cause``."""
    posting_flags = summarise(
        project(
            postings,
            "arn",
            posted_as=f"IF({IS_RECONCILABLE}, lower(transactiontype), NULL)",
        ),
        ["arn"],
        is_reconcilable="bool_or(posted_as IS NOT NULL)",
        is_sale="bool_or(posted_as = 'sale')",
        is_refund="bool_or(posted_as = 'refund')",
    )
    reconcilable_arns = project(
        postings.filter(IS_RECONCILABLE), refund_arn="arn"
    ).distinct()
    refunds = match_refunds_to_sales(postings).join(
        reconcilable_arns, "refund_arn", "left_semi"
    )
    refunded_sales = project(refunds, arn="sale_arn", is_refunded="true").distinct()
    is_matched = f"""CASE fee_code
        WHEN {SALE_FEE} THEN is_reconcilable
        WHEN {REFUND_FEE} THEN is_refund OR (is_sale AND is_refunded)
    END"""
    return project(
        skew_join(
            records, posting_flags.join(refunded_sales, "arn", "left"), "arn"
        ).filter(f"({is_matched}) IS NOT TRUE"),
        "path",
        "line_no",
        "arn",
        "fee_code",
        "settlement_date",
        clearing_amount=from_minor_units("amount"),
        cause=f"""CASE
            WHEN fee_code NOT IN ({SALE_FEE}, {REFUND_FEE}) THEN 'UNKNOWN_FEE_CODE'
            WHEN is_reconcilable IS NULL THEN 'UNKNOWN_ARN'
            ELSE 'NOT_RECONCILABLE'
        END""",
    )


def _reconcile_from_inputs(records: DataFrame, inputs: Inputs) -> DataFrame:
    postings, captures, authorisations = map(
        inputs.table, ("postings", "captures", "authorisations")
    )
    records, refunds = run_concurrently(
        inputs.spark, materialise, [records, match_refunds_to_sales(postings)]
    )
    return reconcile(
        postings,
        records,
        refunds,
        captures,
        authorisations,
        inputs.lookup("currency_codes"),
    )


def _match_refunds_for_arns(postings: DataFrame, arns: DataFrame | None) -> DataFrame:
    """Match refunds to sales where either ARN is in the ``arns`` key set, searching the full posting history."""
    refunds = postings.filter(_IS_REFUND)
    payment_refs = build_key_set(
        prefilter_by_key_sets(postings, arn=arns), "tran_first_ref"
    )
    related_refunds = prefilter_by_key_sets(
        refunds,
        arn=build_key_set(
            prefilter_by_key_sets(refunds, tran_first_ref=payment_refs), "arn"
        ),
    )
    sales = prefilter_by_key_sets(
        postings.filter(_IS_SALE),
        tran_first_ref=build_key_set(related_refunds, "tran_first_ref"),
    )
    return match_refunds_to_sales(union_by_name([related_refunds, sales]))


def _reconcile_period(period: Period, records: DataFrame, inputs: Inputs) -> DataFrame:
    """Reconcile a period against the full history, prefiltering by its keys so only related rows are shuffled."""
    postings = inputs.table("postings")
    period_postings = postings.filter(
        f"{period.holds('postingtime')} AND {IS_RECONCILABLE}"
    )
    period_arns, transaction_ids = run_concurrently(
        inputs.spark,
        lambda key: build_key_set(period_postings, key),
        ["arn", "transactionid"],
    )
    refunds = materialise(
        match_refunds_to_sales(postings)
        if period_arns is None
        else _match_refunds_for_arns(postings, period_arns)
    )
    arns = build_key_set(
        union_by_name(
            [project(period_postings, "arn"), project(refunds, arn="sale_arn")]
        ),
        "arn",
    )
    postings = prefilter_by_key_sets(postings, arn=arns, transactionid=transaction_ids)
    principal_ids = build_key_set(postings, "principalid")
    return reconcile(
        postings,
        materialise(
            collapse_duplicate_records(prefilter_by_key_sets(records, arn=arns))
        ),
        refunds,
        prefilter_by_key_sets(inputs.table("captures"), principalid=principal_ids),
        prefilter_by_key_sets(
            inputs.table("authorisations"),
            principalid=principal_ids,
            transactionid=transaction_ids,
        ),
        inputs.lookup("currency_codes"),
        period,
    )


def summarise_variances_from_inputs(
    records: DataFrame, inputs: Inputs, period: Period | None = None
) -> DataFrame:
    """Build the grouped reconciliation for the given clearing records, reading all other tables from ``inputs``."""
    if period is None:
        return summarise_variances(
            _reconcile_from_inputs(collapse_duplicate_records(records), inputs)
        )
    return summarise_variances(_reconcile_period(period, records, inputs))


def _build_grouped_reconciliation(
    inputs: Inputs, period: Period | None = None
) -> DataFrame:
    return summarise_variances_from_inputs(clearing_records(inputs), inputs, period)


def transaction_criteria_and_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the card criteria that determine each transaction's interchange, with the charges on its captures."""
    df = get_criteria_and_charges(
        *map(Inputs(spark, data_dir).table, ("postings", "captures", "authorisations"))
    )
    id_columns = ("datalakeid", "transactioncaptureid", "transactionid", "principalid")
    return project(
        df,
        *id_columns,
        "interchangeratedescriptor",
        "interchangeamountgbp",
        *CARD_CRITERIA,
    )


def refund_to_sale_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each refund's ARN to the ARN of the original sale."""
    return match_refunds_to_sales(Inputs(spark, data_dir).table("postings"))


def clearing_corrected_arns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clearing records with the corrected ARN used to join them to postings."""
    inputs = Inputs(spark, data_dir)
    postings = inputs.table("postings")
    records = collapse_duplicate_records(
        clearing_records(inputs), *RECORD_LOCATION_COLUMNS
    )
    rekeyed = expand_duplicates(
        rekey_clearing_records(
            records, materialise(match_refunds_to_sales(postings)), postings
        ),
        "copies",
    )
    return project(
        rekeyed,
        *RECORD_LOCATION_COLUMNS,
        "arn",
        "fee_code",
        "correct_arn",
        *CLEARED_AMOUNTS,
        *RECORD_TERMS,
    )


def interchange_reconciliation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every settled Mastercard posting with its cleared amounts and the reason for any difference."""
    inputs = Inputs(spark, data_dir)
    reconciled = _reconcile_from_inputs(
        collapse_duplicate_records(clearing_records(inputs), *RECORD_LOCATION_COLUMNS),
        inputs,
    )
    return project(expand_duplicates(reconciled, "copies"), *DETAIL_COLUMNS)


def interchange_reconciliation_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posted against cleared interchange by day, reason and the attributes that determine the rate."""
    return _build_grouped_reconciliation(Inputs(spark, data_dir))


def interchange_reconciliation_month_to_date(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report posted against cleared interchange for postings in the calendar month of ``as_of``."""
    return _build_grouped_reconciliation(Inputs(spark, data_dir), calendar_month(as_of))


def interchange_reconciliation_last_90_days(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report posted against cleared interchange for postings in the last 90 days."""
    return _build_grouped_reconciliation(
        Inputs(spark, data_dir), since_days_ago(as_of, 90)
    )


def interchange_reconciliation_by_scheme_codes(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Break down the grouped reconciliation by scheme codes, sorted by reason and then by date descending.

    Variance concentrated in one product or service code shows which rate differs between posting and clearing.
    """
    inputs = Inputs(spark, data_dir)
    records = collapse_duplicate_records(
        derive(clearing_records(inputs, FULL_LAYOUT), **SCHEME_CODES), *SCHEME_CODES
    )
    keys = (*GROUP_KEYS, *SCHEME_CODES)
    sort_order = [
        F.desc(key) if key == "posted_on" else F.asc_nulls_last(key) for key in keys
    ]
    return summarise_variances(_reconcile_from_inputs(records, inputs), keys).orderBy(
        sort_order
    )


def unmatched_clearing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clearing records that have no matching settled posting."""
    inputs = Inputs(spark, data_dir)
    return find_unmatched_records(clearing_records(inputs), inputs.table("postings"))
