"""Tests with hand-calculated results, and tests for reports that cannot be fully expressed in SQL."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.printouts import make_clearing_line
from tests.support import (
    assert_matches_expected_sql,
    row_counts,
    make_landed_file,
    write_input_tables,
    run_expected_sql,
    table,
)
from tests.tangled import generate_random_tables
from tillbook.defaults import AS_OF
from tillbook.plans import (
    activity,
    authentication,
    cases,
    finance,
    mastercard_form,
    reconciliation,
    revenue,
    visa_return,
)

SALE = {
    "transactiontype": "Sale",
    "transactionstatus": "Paid",
    "scheme": "Mastercard",
    "businessid": 1,
}


def posting(number, day, amount, **overrides):
    amounts = dict.fromkeys(
        ("transactionamount", "transactionamountgbp"), Decimal(amount)
    )
    return {
        **SALE,
        "datalakeid": number,
        "postingtime": datetime.fromisoformat(day),
        **amounts,
        **overrides,
    }


@pytest.fixture(params=["sample", "tangled"])
def data(request, spark, sample_data, tmp_path):
    return (
        str(sample_data / "sf0.01")
        if request.param == "sample"
        else write_input_tables(tmp_path, **generate_random_tables(seed=4))
    )


def test_profit_metrics_for_single_business(spark, tmp_path):
    def make_adjustment(adjustment_type, income, cost):
        base_fields = {
            "created_at": datetime(2024, 5, 1),
            "period": date(2024, 4, 1),
            "bid": 1,
            "comment": "",
        }
        return {
            **base_fields,
            "type": adjustment_type,
            "revenue": Decimal(income),
            "cos": Decimal(cost),
        }

    fees = {
        "totalrevenuegbp": Decimal(100),
        "interchangegbp": Decimal(20),
        "schemefeesgbp": Decimal(4),
    }
    data = write_input_tables(
        tmp_path,
        postings=[
            posting(1, "2024-04-30 23:59:59", 1000, **fees),
            posting(2, "2024-03-01", 5),
            posting(3, "2024-03-01", -5),
        ],
        adjustments=[
            make_adjustment("FX", 10, 2),
            make_adjustment("partner_commission", 8, 0),
            make_adjustment("value_allocated_interchange", 0, 1),
        ],
    )
    columns = (
        "period_start",
        "is_first_trading_month",
        "turnover",
        "total_revenue",
        *revenue.PROFIT_CHAIN,
    )
    assert sorted(
        row_counts(revenue.combined_revenue_report(spark, data), *columns)
    ) == [
        (date(2024, 3, 1), "No", 0, 0, 0, 0, 0),
        (date(2024, 4, 1), "Yes", 1000, 110, 84, 76, 75),
    ]


def test_net_zero_month_counts_as_trading_only_if_a_mart_row_has_turnover(
    spark, tmp_path
):
    def make_sales(business_id, offset_store):
        march_postings = [
            posting(1, "2024-03-01", 5, mid=1),
            posting(2, "2024-03-01", -5, mid=offset_store),
        ]
        rows = [*march_postings, posting(3, "2024-04-01", 1)]
        return [
            row
            | {
                "businessid": business_id,
                "datalakeid": 10 * business_id + row["datalakeid"],
            }
            for row in rows
        ]

    data = write_input_tables(
        tmp_path, postings=make_sales(1, offset_store=1) + make_sales(2, offset_store=2)
    )
    first_months_df = revenue.combined_revenue_report(spark, data).filter(
        "is_first_trading_month = 'Yes'"
    )
    assert sorted(row_counts(first_months_df, "business_id", "period_start")) == [
        ("1", date(2024, 4, 1)),
        ("2", date(2024, 3, 1)),
    ]


def test_overlapping_spans_are_counted_without_join_explosion(spark, tmp_path):
    span_count = 3000
    spans = [
        {
            "bid": 1,
            "kind": kind,
            "holder": "Ann",
            "startdate": date(2024, 1, 1) - timedelta(n),
        }
        for kind in ("manager", "secondary", "legal_entity")
        for n in range(span_count)
    ]
    data = write_input_tables(
        tmp_path, postings=[posting(1, "2024-03-10", 1)], business_history=spans
    )
    assert (
        finance.financial_report_records(spark, data).first().turnover == span_count**2
    )
    assert (
        revenue.combined_revenue_report(spark, data).first().turnover == span_count**4
    )


def test_reconciliation_assigns_reason_codes(spark, tmp_path):
    def make_arn(number):
        return f"{number:023d}"

    def make_posting_with_arn(number, **overrides):
        defaults = {
            "arn": make_arn(number),
            "interchange": Decimal("0.05"),
            "transactioncurrency": "GBP",
        }
        return posting(number, "2024-03-10", 10, **defaults | overrides)

    clearing_lines = [
        make_clearing_line(arn=make_arn(1), amount=1099, fee=5),
        make_clearing_line(arn=make_arn(2), amount=1100, fee=5),
        make_clearing_line(arn=make_arn(3), amount=1000, fee=5, currency_code=702),
        make_clearing_line(arn=make_arn(1), amount=1000, fee=5, fee_code=29),
        make_clearing_line(arn=make_arn(9)),
    ]
    refund = make_posting_with_arn(
        5, transactiontype="Refund", tran_first_ref="T1", interchange=Decimal("-0.05")
    )
    data = write_input_tables(
        tmp_path,
        postings=[
            make_posting_with_arn(1, tran_first_ref="T1"),
            make_posting_with_arn(2),
            make_posting_with_arn(3),
            make_posting_with_arn(4),
            refund,
        ],
        landed_files=[
            make_landed_file("IP755120-AA.txt", "\n".join(clearing_lines), "clearing")
        ],
        lookup_files=[
            {
                "name": "currency_codes",
                "content": "header\nGBP,701,2,Pound\nEUR,702,2,Euro",
            }
        ],
    )
    details_df = reconciliation.interchange_reconciliation_details(spark, data)
    assert sorted(row_counts(details_df, "datalakeid", "line_no", "reason")) == [
        (1, 1, "ROUNDING"),
        (2, 2, "OTHERS"),
        (3, 3, "CURRENCY_NOT_MATCHED"),
        (4, None, "NOT_FOUND"),
        (5, 4, "ROUNDING"),
    ]
    assert row_counts(
        reconciliation.unmatched_clearing_records(spark, data), "line_no", "cause"
    ) == {(5, "UNKNOWN_ARN"): 1}


def test_duplicate_join_keys_are_counted_without_join_explosion(spark, tmp_path):
    rows_per_key, arn = 3000, "1" * 23
    join_keys = {"transactionid": "T1", "principalid": 0}
    data = write_input_tables(
        tmp_path,
        postings=[posting(1, "2024-03-10", 1, arn=arn, **join_keys)] * rows_per_key,
        authorisations=[
            {**join_keys, "principalid": n, "transactiontype": 1}
            for n in range(rows_per_key)
        ],
        captures=[
            {"transactioncaptureid": n, "principalid": 0, "markupamount": Decimal(1)}
            for n in range(rows_per_key)
        ],
        landed_files=[
            make_landed_file("IP755120-AA.txt", make_clearing_line(arn=arn), "clearing")
        ],
    )
    assert (
        finance.financial_report_records(spark, data).first().turnover
        == rows_per_key**2
    )
    assert (
        reconciliation.interchange_reconciliation_grouped(spark, data)
        .first()
        .posting_count
        == rows_per_key**4
    )


def test_chargeback_deadlines(spark):
    scenarios = [
        ({}, None),
        ({11: 45}, "Pending"),
        ({11: 46}, "Lost"),
        ({11: 90, 13: 45}, "Pending"),
        ({11: 90, 13: 46}, "Won"),
        ({11: 90, 13: 60, 61: 29}, "Pending"),
        ({11: 90, 13: 60, 61: 30}, None),
        ({11: 90, 13: 60, 61: 31}, "Lost"),
        ({11: 90, 13: 60, 61: 31, 12: 1}, "Won"),
    ]
    end_of_day = datetime.combine(AS_OF, datetime.max.time())
    events = [
        {
            "transaction_id": 100 * sale_index + event_type,
            "txn_first_id": 100 * sale_index,
            "event_type_id": event_type,
            "description": "Noted",
            "transaction_time": end_of_day - timedelta(age_days),
        }
        for sale_index, (event_ages, _) in enumerate(scenarios)
        for event_type, age_days in {0: 200, **event_ages}.items()
    ]
    cases_df = cases.chargeback_cases(
        table(spark, "ledger_events", events), table(spark, "authorisations", [])
    )
    status_rows = (
        cases.with_chargeback_status(cases_df, AS_OF).orderBy("sale_id").collect()
    )
    assert [row.status for row in status_rows] == [status for _, status in scenarios]


def test_three_ds_report_filters_by_merchant_and_date(spark, tmp_path):
    attempts = [
        {
            "principalid": n,
            "merchant_id": merchant,
            "protocolversion": "",
            "starttime": datetime(2023, 12, day),
        }
        for n, (merchant, day) in enumerate([(1, 30), (1, 31), (2, 1)])
    ]
    data = write_input_tables(tmp_path, authorisations=attempts)
    report_df = authentication.three_ds_monthly_report(
        spark, data, date(2024, 1, 5), merchant=1
    )
    assert row_counts(report_df, "year", "month", "merchant_id", "auth_count") == {
        ("2023", "12", 1, 0): 1
    }


def test_mastercard_form_is_ordered_and_matches_expected_figures(spark, data):
    lines = mastercard_form.mastercard_quarterly_form(spark, data).collect()
    assert [line.line_no for line in lines] == list(range(1, 73))
    assert lines[1].caption.startswith("2024 Q1")
    figures = Counter(
        (line.line_no, line.item_count, line.volume_gbp) for line in lines
    )
    assert figures == run_expected_sql("mastercard_form_figures", data)[1]


def test_visa_acceptance_counts_match_expected_sql(spark, data):
    assert_matches_expected_sql(
        visa_return.visa_acceptance_counts(spark, data).drop("caption"),
        "visa_acceptance_figures",
        data,
    )


def test_activity_estimates_are_exact_at_low_cardinality(spark, data):
    assert_matches_expected_sql(
        activity.approx_active_counts(spark, data), "exact_active_counts", data
    )


def test_activity_estimates_are_within_tolerance_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    postings_df = spark.range(300_000).selectExpr(
        "id div 10 AS businessid",
        "id div 2 AS mid",
        "string(id) AS transactionid",
        "'Visa' AS scheme",
        "'Paid' AS transactionstatus",
        "make_timestamp_ntz(2024, int(1 + id div 100000), 1, 0, 0, 0) AS postingtime",
    )
    estimates = row_counts(
        activity.estimate_activity(postings_df),
        "grain",
        *activity.DISTINCT_COUNT_COLUMNS,
    )
    for grain, *counts in estimates:
        num_rows = 300_000 if grain == "quarter" else 100_000
        assert counts == pytest.approx(
            [num_rows / 10, num_rows / 2, num_rows], rel=0.03
        )
    duplicated_df = postings_df.union(postings_df).repartition(5)
    assert (
        row_counts(
            activity.estimate_activity(duplicated_df),
            "grain",
            *activity.DISTINCT_COUNT_COLUMNS,
        )
        == estimates
    )
