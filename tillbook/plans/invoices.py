"""Scheme invoices in GBP, with the product and the party that each line is charged to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.literals import literal, is_in, translate
from tillbook.functions.money import cast_as_total, convert_currency, or_zero
from tillbook.functions.periods import month_start
from tillbook.operators.columns import derive, project, union_by_name, summarise
from tillbook.operators.rates import with_rate
from tillbook.sources.inputs import Inputs
from tillbook.sources.sheets import read_sheet_records

# The acquirer's own Visa invoice accounts, mapped to the company that holds each.
OWN_ACCOUNTS = {"ACC-100": "NORTH", "ACC-200": "SOUTH"}
OWN_PRODUCT = "ACQ"
OWN_PROCESSOR = "north"

# The collection method for fees that Mastercard deducts from the daily settlement.
COLLECTED_IN_SETTLEMENT = "gcms"


def _with_parties(lines: DataFrame, bin_map: DataFrame) -> DataFrame:
    """Left join Visa invoice lines to the BIN map, filling nulls with the defaults for the acquirer's own accounts."""
    join_condition = F.expr(
        "invoice_account = listed_account AND coalesce(mapping, entity_id) = bin"
    )
    default_company = translate("invoice_account", OWN_ACCOUNTS)
    return derive(
        lines.join(
            bin_map.withColumnRenamed("invoice_account", "listed_account"),
            join_condition,
            "left",
        ),
        product=f"coalesce(product, IF({is_in('invoice_account', OWN_ACCOUNTS)}, {literal(OWN_PRODUCT)}, NULL))",
        processor=f"coalesce(processor, {default_company})",
        settlement_entity=f"coalesce(settlement_entity, {default_company})",
    )


def summarise_fee_collections(lines: DataFrame, bin_map: DataFrame) -> DataFrame:
    """Sum Visa invoice lines in their billing currency. Each counts once, using its first matching BIN map record."""
    first_record_aggs = {
        name: f"min_by({name}, line_no)"
        for name in ("product", "processor", "settlement_entity")
    }
    deduplicated_bins = summarise(
        bin_map, ["invoice_account", "bin"], **first_record_aggs, listings="count(*)"
    )
    collection_label = "IF(lower(current_or_previous) = 'current billing', 'Next Collection', 'Previously Collected')"
    labelled_lines = derive(
        _with_parties(lines, deduplicated_bins),
        billing_currency="upper(billing_currency)",
        reporting_summary=f"product || ' - ' || {collection_label} || ' - ' || settlement_entity",
    )
    totals = summarise(
        labelled_lines,
        ["invoice_date", "invoice_account", "billing_currency", "reporting_summary"],
        line_count="count(*)",
        ambiguous_lines="count_if(listings > 1)",
        **{name: cast_as_total(or_zero(f"sum({name})")) for name in ("total", "tax")},
    )
    return derive(totals, combined_amount=cast_as_total("total + tax"))


def analyse_visa_invoices(
    lines: DataFrame, bin_map: DataFrame, billing_events: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert Visa invoice lines to GBP, returning one row per match in the lookups and FX rates."""
    events = billing_events.withColumnRenamed("event_id", "billing_line")
    enriched = _with_parties(lines, bin_map).join(events, "billing_line", "left")
    return project(
        with_rate(enriched, rates, "billing_currency", "GBP", "invoice_date"),
        "path",
        "line_no",
        "invoice_date",
        "invoice_account",
        "rate",
        cost_gbp=convert_currency(or_zero("total"), "rate"),
        vat_gbp=convert_currency(or_zero("tax"), "rate"),
        bin="coalesce(bin, entity_id)",
        **{
            name: name
            for name in (
                "product",
                "processor",
                "settlement_entity",
                "billing_cycle",
                "recovery",
            )
        },
        settlement_status="""CASE lower(current_or_previous)
            WHEN 'current billing' THEN 'To be collected from ' || settlement_entity
            WHEN 'previously collected' THEN 'Previous Collected from ' || settlement_entity
            ELSE 'Check'
        END""",
    )


def analyse_mastercard_invoices(
    lines: DataFrame, ica_map: DataFrame, billing_events: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert Mastercard invoice lines to GBP. Costs default to 0 when the amount or FX rate is missing."""
    enriched = lines.join(
        ica_map.withColumnRenamed("ica", "activity_ica"), "activity_ica", "left"
    )
    enriched = with_rate(
        enriched.join(billing_events, "event_id", "left"),
        rates,
        "currency",
        "GBP",
        "billing_cycle_date",
    )
    cost_exprs = {
        "service_gbp": or_zero(convert_currency("total_charge", "rate")),
        "vat_gbp": or_zero(convert_currency("vat_charge", "rate")),
        "total_gbp": or_zero(
            convert_currency(
                f"({or_zero('total_charge')} + {or_zero('vat_charge')})", "rate"
            )
        ),
    }
    allocation_cols = ("product", "processor", "billing_cycle", "recovery")
    return project(
        derive(enriched, **cost_exprs),
        "path",
        "line_no",
        "billing_cycle_date",
        "rate",
        *cost_exprs,
        *allocation_cols,
        reporting_summary="product || ' - ' || collection_method || ' - ' || processor",
        paid_by_settlement=f"lower(collection_method) <=> {literal(COLLECTED_IN_SETTLEMENT)}",
        own_processor=f"lower(processor) <=> {literal(OWN_PROCESSOR)}",
    )


def summarise_monthly_fees(
    visa_lines: DataFrame, mastercard_lines: DataFrame
) -> DataFrame:
    """Aggregate both schemes' analysed invoice lines by month, product, processor and settlement method.

    Lines matching several rates or lookup records count as ``ambiguous_lines`` and are deduplicated, keeping the
    highest rate, then the allocation that sorts last. ``unpriced_lines`` have no rate and add nothing to the costs.
    """
    allocation_cols = ("product", "processor", "recovery")
    settlement_method = """
        IF(paid_by_settlement, 'Taken from settlement', 'Paid by hand')
        || IF(own_processor, ' for own processing', ' for others')
    """
    scheme_dfs = [
        derive(
            visa_lines,
            scheme="'Visa'",
            period_start=month_start("invoice_date"),
            settlement="settlement_status",
        ),
        derive(
            mastercard_lines,
            scheme="'Mastercard'",
            period_start=month_start("billing_cycle_date"),
            settlement=settlement_method,
            cost_gbp="service_gbp",
        ),
    ]
    best_match = f"max(struct(rate, {', '.join(allocation_cols)}, settlement, period_start, cost_gbp, vat_gbp))"
    deduplicated = summarise(
        union_by_name(scheme_dfs),
        ["scheme", "path", "line_no"],
        readings="count(*)",
        reading=best_match,
    )
    return summarise(
        deduplicated.select("scheme", "readings", "reading.*"),
        ["period_start", "scheme", *allocation_cols, "settlement"],
        line_count="count(*)",
        ambiguous_lines="count_if(readings > 1)",
        unpriced_lines="count_if(rate IS NULL)",
        cost_gbp=or_zero("sum(cost_gbp)"),
        vat_gbp=or_zero("sum(vat_gbp)"),
    )


def visa_invoice_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Visa's fees in GBP, with the party that each is to be collected from."""
    inputs = Inputs(spark, data_dir)
    lookups = map(inputs.lookup, ("bin_map", "billing_events"))
    return analyse_visa_invoices(
        read_sheet_records(inputs, "visa_fees"), *lookups, inputs.fx_rates()
    )


def visa_fee_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Visa's upcoming and past fee collections, including tax, by invoice date, account, currency and party."""
    inputs = Inputs(spark, data_dir)
    return summarise_fee_collections(
        read_sheet_records(inputs, "visa_fees"), inputs.numbered_lookup("bin_map")
    )


def mastercard_invoice_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Mastercard's fees in GBP, with the product, processor and collection method of each."""
    inputs = Inputs(spark, data_dir)
    lookups = map(inputs.lookup, ("ica_map", "billing_events"))
    return analyse_mastercard_invoices(
        read_sheet_records(inputs, "mastercard_fees"), *lookups, inputs.fx_rates()
    )


def scheme_fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum both schemes' fees in GBP by month, product, processor and settlement method, for accruals."""
    return summarise_monthly_fees(
        visa_invoice_analysis(spark, data_dir),
        mastercard_invoice_analysis(spark, data_dir),
    )
