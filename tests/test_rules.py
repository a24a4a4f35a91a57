"""Business rule tests on small datasets with hand-calculated results. All names and numbers are synthetic."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.printouts import make_clearing_line
from tests.support import (
    append_rows,
    row_counts,
    make_landed_file,
    write_input_tables,
    make_lookup_rows,
    sheet,
    table,
)
from tillbook.catalog import JOBS
from tillbook.defaults import AS_OF
from tillbook.plans import cases, payouts

DAY = date(2023, 8, 10)
SALE = {
    "transactiontype": "Sale",
    "transactionstatus": "Paid",
    "postingtime": datetime(2023, 8, 10, 23, 59),
}

DISPUTE = 71
RESPONSE = 73
PRE_ARBITRATION = 74
REVERSAL = 77


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a job on them."""

    def run_job(name, *options, **tables):
        return JOBS[name](
            spark, write_input_tables(tmp_path / name, **tables), *options
        )

    return run_job


def sale(number, amount="10", **overrides):
    amounts = dict.fromkeys(
        ("transactionamount", "transactionamountgbp"), amount and Decimal(amount)
    )
    return {
        **SALE,
        "datalakeid": number,
        "transactionid": f"T{number}",
        **amounts,
        **overrides,
    }


def rate(currency, to_currency, value):
    return {
        "rate_date": DAY,
        "from_currency": currency,
        "to_currency": to_currency,
        "rate": value and Decimal(value),
    }


def compute_dispute_statuses(spark, status_fn, scenarios):
    """Return each scenario's status, given its stage ages in days. A negated stage ID gets a null description."""
    as_of_end = datetime.combine(AS_OF, datetime.max.time())
    events = [
        {
            "transaction_id": 100 * number + abs(stage),
            "txn_first_id": 100 * number,
            "event_type_id": abs(stage),
            "external_ref": "T",
            "description": "Noted" if stage >= 0 else None,
            "transaction_time": as_of_end - timedelta(age_days),
        }
        for number, (stage_ages, _) in enumerate(scenarios)
        for stage, age_days in {0: 200, DISPUTE: 100, **stage_ages}.items()
    ]
    disputed_df = table(spark, "authorisations", [{"transactionid": "T"}]).selectExpr(
        "*", "'Late goods' AS reason"
    )
    status_df = status_fn(
        cases.build_dispute_cases(table(spark, "ledger_events", events), disputed_df),
        AS_OF,
    )
    return [row.status for row in status_df.orderBy("sale_id").collect()]


def test_collaboration_dispute_gives_each_party_thirty_days_to_respond(spark):
    scenarios = [
        ({DISPUTE: 30}, "Pending"),
        ({DISPUTE: 31}, "Lost"),
        ({RESPONSE: 30}, "Pending"),
        ({RESPONSE: 31}, "Won"),
        ({-RESPONSE: 30}, "Lost"),
        ({RESPONSE: 60, PRE_ARBITRATION: 30}, "Pending"),
        ({RESPONSE: 60, PRE_ARBITRATION: 31}, "Lost"),
        ({RESPONSE: 60, PRE_ARBITRATION: 31, REVERSAL: 0}, "Won"),
        ({RESPONSE: 60, PRE_ARBITRATION: 31, -REVERSAL: 0}, None),
        ({PRE_ARBITRATION: 5}, None),
    ]
    assert compute_dispute_statuses(spark, cases.judge_by_collaboration, scenarios) == [
        status for _, status in scenarios
    ]


def test_dispute_is_lost_unless_reversed_within_sixty_days(spark):
    scenarios = [
        ({DISPUTE: 60}, "Pending"),
        ({DISPUTE: 61}, "Lost"),
        ({REVERSAL: 0}, "Won"),
        ({PRE_ARBITRATION: 40, -REVERSAL: 10}, "Won"),
        ({PRE_ARBITRATION: 41, -REVERSAL: 10}, None),
        ({-PRE_ARBITRATION: 40, -REVERSAL: 10}, None),
    ]
    assert compute_dispute_statuses(spark, cases.judge_by_reversal, scenarios) == [
        status for _, status in scenarios
    ]


def test_card_categories(run):
    cards = [("VI", "D", "F", ""), ("VI", "D", "F", "X"), ("MC", "C", None, None)]
    cards += [("AM", "C", "A", None), ("vi", "D", "F", "")]
    columns = ("principalid", "scheme", "afs", "productid", "productsubtype")
    categories_df = run(
        "card_categories",
        authorisations=[
            dict(zip(columns, (number, *card))) for number, card in enumerate(cards)
        ],
        lookup_files=make_lookup_rows(
            product_cards=[
                "VI,D,F^^,,CONDEB",
                "VI,D,F^^,X,ONE",
                "VI,D,F,X,TWO",
                "AM,C,A,,OTHER",
            ]
        ),
    )
    assert row_counts(categories_df) == Counter(
        [(0, "CONDEB"), (1, "ONE"), (1, "TWO"), (2, "CONCRED"), (3, "AMEX"), (4, None)]
    )


def test_margin_for_sale_with_two_captures(run):
    costs = {
        "incomeamountgbp": "5",
        "interchangegbp": "1",
        "schemefeesgbp": "0.5",
        "nonsales_schemefeesgbp": "0.25",
    }
    pricing = {
        "incomevariable": "1.5",
        "incomefixedfee": "0.05",
        "transactionfeegbp": "0.1",
        "markupamountgbp": "0.3",
    }
    authorisation = {
        "principalid": 1,
        "authcurrency": "eur",
        "starttime": SALE["postingtime"],
        "protocolversion": "2",
    }
    (row,) = run(
        "pricing_profitability",
        postings=[
            sale(
                1,
                "100",
                principalid=1,
                **{name: Decimal(value) for name, value in costs.items()},
            )
        ],
        authorisations=[authorisation],
        captures=[
            {
                "principalid": 1,
                **{name: Decimal(value) for name, value in pricing.items()},
            }
        ]
        * 2,
        fx_rates=[rate("EUR", "GBP", "0.9")],
    ).collect()
    price_point = row.secure_flag, row.income_variable, row.income_fixed_fee_gbp
    assert price_point == ("SEC", Decimal("0.015"), Decimal("0.05"))
    assert (
        row.transaction_count,
        row.turnover,
        row.total_revenue,
        row.interchange_fee,
    ) == (2, 200, 10, 2)
    margin_breakdown = (
        row.scheme_fees,
        row.fee_revenue,
        row.markup_revenue,
        row.net_revenue,
        row.msc_margin,
    )
    assert margin_breakdown == tuple(map(Decimal, ("1.5", "0.2", "0.6", "6", "5.2")))


INVOICE_TABLES = {
    "landed_files": [
        sheet(
            "visa_fees",
            f"{DAY},ACC-100,111,222,E1,eur,Current Billing,100.00,20.00",
            f"{DAY},ACC-200,333,,E9,USD,previously collected,-10.00,",
            f"{DAY},ACC-900,444,,E1,JPY, current billing,7.00,1.00",
        ),
        sheet(
            "mastercard_fees",
            f"{DAY},1,07,E1,eur,GCMS,10.00,2.00",
            f"{DAY},2,7,E1,USD,Wire,,4.00",
        ),
    ],
    "lookup_files": make_lookup_rows(
        bin_map=["ACC-100,222,ISS,WEST,Acme", "ACC-100,222,ATM,,"],
        billing_events=["E1,monthly,merchant"],
        ica_map=["07,ACQ,North"],
    ),
    "fx_rates": [
        rate("EUR", "gbp", "0.9"),
        rate("USD", "GBP", "0.5"),
        rate("USD", "GBP", "0.75"),
    ],
}


def test_visa_invoice_analysis_returns_one_row_per_match(run):
    columns = (
        "line_no",
        "cost_gbp",
        "vat_gbp",
        "bin",
        "product",
        "processor",
        "recovery",
        "settlement_status",
    )
    assert row_counts(
        run("visa_invoice_analysis", **INVOICE_TABLES), *columns
    ) == Counter(
        [
            (2, 90, 18, "222", "ISS", "WEST", "merchant", "To be collected from Acme"),
            (
                2,
                90,
                18,
                "222",
                "ATM",
                "NORTH",
                "merchant",
                "To be collected from NORTH",
            ),
            (3, -5, 0, "333", "ACQ", "SOUTH", None, "Previous Collected from SOUTH"),
            (3, -7.5, 0, "333", "ACQ", "SOUTH", None, "Previous Collected from SOUTH"),
            (4, None, None, "444", None, None, "merchant", "Check"),
        ]
    )


def test_mastercard_invoice_analysis_returns_one_row_per_match(run):
    columns = (
        "service_gbp",
        "vat_gbp",
        "total_gbp",
        "reporting_summary",
        "paid_by_settlement",
        "own_processor",
    )
    assert row_counts(
        run("mastercard_invoice_analysis", **INVOICE_TABLES), *columns
    ) == Counter(
        [
            (9, Decimal("1.8"), Decimal("10.8"), "ACQ - GCMS - North", True, True),
            (0, 2, 2, None, False, False),
            (0, 3, 3, None, False, False),
        ]
    )


def test_fee_summary_counts_each_line_once_despite_duplicate_rates_and_keys(run):
    columns = (
        "scheme",
        "product",
        "line_count",
        "ambiguous_lines",
        "unpriced_lines",
        "cost_gbp",
        "vat_gbp",
    )
    assert row_counts(run("scheme_fee_summary", **INVOICE_TABLES), *columns) == Counter(
        [
            ("Visa", "ISS", 1, 1, 0, 90, 18),
            ("Visa", "ACQ", 1, 1, 0, -7.5, 0),
            ("Visa", None, 1, 0, 1, 0, 0),
            ("Mastercard", "ACQ", 1, 0, 0, 9, Decimal("1.8")),
            ("Mastercard", None, 1, 1, 0, 0, 3),
        ]
    )


def test_visa_fee_collections_use_first_bin_mapping(run):
    assert row_counts(run("visa_fee_collections", **INVOICE_TABLES)) == Counter(
        [
            (DAY, "ACC-100", "EUR", "ISS - Next Collection - Acme", 1, 1, 100, 20, 120),
            (
                DAY,
                "ACC-200",
                "USD",
                "ACQ - Previously Collected - SOUTH",
                1,
                0,
                -10,
                0,
                -10,
            ),
            (DAY, "ACC-900", "JPY", None, 1, 0, 7, 1, 8),
        ]
    )


RETURN_LOOKUPS = make_lookup_rows(
    transaction_classes=["1,Online", "6,Transfer"],
    jurisdictions=[
        "DE,1,,1,0",
        "FR,1,,1,0",
        "TR,0,,1,0",
        "UA,0,,1,0",
        "US,,,1,0",
        "JP,0,,0,1",
        "FR,1,,1,1",
    ],
    mastercard_products=["MSI,CONSUMER,debit,1", "MCC,COMMERCIAL,credit,0"],
    visa_countries=[
        "gb,Domestic,0",
        "GI,DOMESTIC,1",
        "DE,Europe_EEA,",
        "FR,Europe_EEA,0",
        "TR,Europe_Others,0",
    ],
)


def make_online_sale(number, scheme, route="DE-FR", currency="GBP", **overrides):
    countries = dict(zip(("merchantcountry", "cardissuecountry"), route.split("-")))
    return (
        sale(
            number,
            scheme=scheme,
            transactioncurrency=currency,
            transactionclass="Online",
            **countries,
        )
        | overrides
    )


@pytest.mark.parametrize(
    ("scheme", "routes"),
    [
        (
            "Mastercard",
            {
                "Domestic": ["US-US"],
                "INTRA_SEPA": ["DE-FR"],
                "INTRA_NON_SEPA": ["TR-UA"],
                "INTER_EUROPEAN": ["DE-TR", "UA-FR"],
                "INTER_REGIONAL": ["DE-US", "US-TR"],
                None: ["DE-JP", "XX-XX"],
            },
        ),
        (
            "Visa",
            {
                "Domestic": ["US-US", "GB-GI"],
                "Europe_EEA": ["DE-fr"],
                "Europe_Non_EEA": ["GB-DE", "FR-TR", "TR-GI"],
                "International": ["DE-US", "US-us"],
            },
        ),
    ],
)
def test_classifies_routes_by_jurisdiction(run, scheme, routes):
    expected = [
        (route, jurisdiction)
        for jurisdiction, route_group in routes.items()
        for route in route_group
    ]
    postings = [
        make_online_sale(n, scheme, route, transactionid=route)
        for n, (route, _) in enumerate(expected)
    ]
    tables = {
        "postings": postings,
        "lookup_files": RETURN_LOOKUPS,
        "fx_rates": [rate("GBP", "EUR", "1.2")],
    }
    lines_df = run(f"{scheme.lower()}_quarterly_lines", **tables)
    assert row_counts(
        lines_df, "transactionid", "jurisdiction", "amount_eur"
    ) == Counter(
        (route, jurisdiction, 12) for route, jurisdiction in expected if jurisdiction
    )


def test_reports_only_rate_gaps_affecting_quarterly_returns(run):
    postings = [
        *(
            make_online_sale(n, "Visa", currency=currency)
            for n, currency in enumerate(["GBP", "USD", "SEK", "DKK"])
        ),
        make_online_sale(4, "Mastercard", currency="DKK"),
        make_online_sale(5, "Amex", currency="NOK"),
        make_online_sale(6, "Visa", currency="NOK", transactiontype="Refund"),
        make_online_sale(7, "Mastercard", currency="NOK", transactionclass="Transfer"),
        make_online_sale(8, "Mastercard", "DE-JP", currency="NOK"),
    ]
    rates = [
        rate(*quote)
        for quote in [("GBP", "EUR", "1.1"), ("GBP", "eur", None), ("SEK", "EUR", None)]
    ]
    rates += [rate("USD", "EUR", "0.9")] * 2 + [rate("dkk", "EUR", "0.1")]
    assert row_counts(
        run(
            "euro_rate_gaps",
            postings=postings,
            lookup_files=RETURN_LOOKUPS,
            fx_rates=rates,
        )
    ) == Counter(
        [
            (DAY, "GBP", 1, 10, 2, "CONFLICTING"),
            (DAY, "SEK", 1, 10, 1, "EMPTY"),
            (DAY, "DKK", 2, 20, 0, "MISSING"),
        ]
    )


def test_volumes_are_assigned_to_ica_by_legal_entity_and_product(run):
    payments = [
        (1, "msi", "1"),
        (1, "MCC", "2"),
        (1, "MCC", "4"),
        (1, "???", "8"),
        (2, "MCC", "16"),
    ]
    volumes_df = run(
        "mastercard_return_by_ica",
        {("East", False): "001", ("East", True): "002"},
        postings=[
            make_online_sale(
                n,
                "Mastercard",
                principalid=n,
                businessid=business_id,
                transactionamountgbp=Decimal(amount),
            )
            for n, (business_id, _, amount) in enumerate(payments)
        ],
        authorisations=[
            {"principalid": n, "productid": product}
            for n, (_, product, _) in enumerate(payments)
        ],
        merchants=[
            {"merchant_id": 1, "legal_entity": "EAST"},
            {"merchant_id": 2, "legal_entity": "EAST "},
        ],
        lookup_files=RETURN_LOOKUPS,
        fx_rates=[rate("GBP", "EUR", "1.2")],
    )
    assert row_counts(
        volumes_df,
        "posting_quarter",
        "ica",
        "debit_credit",
        "transaction_count",
        "amount_gbp",
    ) == Counter(
        [
            (3, "002", "DEBIT", 1, 1),
            (3, "001", "CREDIT", 2, 6),
            (3, None, "CREDIT", 1, 8),
            (3, None, "CREDIT", 1, 16),
        ]
    )


def store(number, merchant_id, status, *terminals, **overrides):
    fields = ("terminal_id", "acquirer_id", "terminal_status", "trans_class_id")
    terminal_rows = [dict(zip(fields, terminal)) for terminal in terminals]
    return {
        "store_id": number,
        "merchant_id": merchant_id,
        "status": status,
        "terminals": terminal_rows,
        **overrides,
    }


MERCHANT_NETWORK_TABLES = {
    "merchants": [
        {
            "merchant_id": merchant_id,
            "merchant_type": merchant_type,
            "legal_entity_id": entity_id,
        }
        for merchant_id, merchant_type, entity_id in [
            (1, 6, 10),
            (2, 6, 0),
            (3, 6, 10),
            (4, 15, 17),
        ]
    ],
    "stores": [
        store(
            1,
            1,
            2,
            ("A", 10, 1, -2),
            ("B", 10, 1, 1),
            ("X", 10, 0, -2),
            golive_date=datetime(2023, 12, 31, 23),
        ),
        store(2, 1, 2, ("A", 10, 1, -2), golive_date=datetime(2024, 1, 1)),
        store(3, 2, 2, ("C", 9, 1, -2), golive_date=datetime(2024, 3, 31, 23)),
        store(4, 3, 0, ("D", 10, 1, -2), closed_suspended_dt=datetime(2024, 2, 1)),
        store(5, 3, 0, closed_suspended_dt=datetime(2024, 2, 1)),
        store(6, 4, 2, ("E", 17, 0, 1), golive_date=datetime(2024, 2, 1)),
    ],
    "postings": [
        sale(mid, mid=mid, postingtime=posted_at)
        for mid, posted_at in [
            (1, datetime(2024, 3, 31, 23)),
            (2, datetime(2024, 1, 1)),
            (3, datetime(2024, 4, 1)),
        ]
    ],
}


def test_mastercard_acceptance_counts(run):
    assert dict(
        run("mastercard_acceptance_counts", **MERCHANT_NETWORK_TABLES).collect()
    ) == {
        "merchants": 1,
        "new_merchants": 1,
        "lost_merchants": 1,
        "locations": 2,
        "new_locations": 2,
        "lost_locations": 1,
        "pos_terminals": 1,
        "pos_locations": 2,
    }


def test_visa_acceptance_counts_deduplicate_equal_counts_per_legal_entity(run):
    assert sorted(
        row_counts(
            run("visa_acceptance_counts", **MERCHANT_NETWORK_TABLES),
            "metric_no",
            "north",
            "south",
        )
    ) == [
        (1, 1, None),
        *((n, 3, None) for n in (2, 3, 4)),
        *((n, 2, None) for n in (5, 6, 7, 8)),
        *((n, None, 1) for n in (9, 10)),
    ]


def make_store(number, owner_ref, *payees):
    fields = ("payee_id", "bank_sortcode", "bank_account_number")
    return {
        "store_id": number,
        "owner_ref": owner_ref,
        "payees": [dict(zip(fields, payee)) for payee in payees],
    }


def test_returns_latest_payee_for_numeric_owner_refs_only(spark):
    stores = [
        make_store(1, "7", (5, "", "lower store"), (None, "", "no id")),
        make_store(
            2,
            "007",
            (5, "", "earlier in the list"),
            (5, "00-11 22", " 01 "),
            (4, "", "older"),
        ),
        *(
            make_store(3, owner_ref, (9, "", "not a number"))
            for owner_ref in (" 7", "+7", "M7", "9" * 19)
        ),
    ]
    assert row_counts(payouts.get_latest_payees(table(spark, "stores", stores))) == {
        (7, 5, "001122", " 01 "): 1
    }


def test_merchant_profiles_normalise_addresses(run):
    address_lines = dict(
        zip(
            (f"address_line{n}" for n in range(1, 5)),
            (" 1 Mill Way ", "", "Old,,Town", " "),
        )
    )
    location = {"city": "Leeds ", "country_code": "GB", "zip": "L1"}
    direct_fields = {"relationship": "direct", "merchantcountrycode": "gb"}
    profiles_df = run(
        "direct_merchant_profiles",
        postings=[
            *(sale(n, businessid=n % 3, **direct_fields) for n in range(4)),
            sale(9, businessid=9, relationship="ISO"),
        ],
        merchants=[
            {"merchant_id": 0, **address_lines, **location},
            {"merchant_id": 1, **address_lines, **location, "address_line3": None},
        ],
        stores=[make_store(1, "0", (1, "00-11-22", "01"))],
    )
    assert row_counts(
        profiles_df,
        "merchant_id",
        "company_address",
        "street",
        "locality",
        "bank_sort_code",
    ) == Counter(
        [
            (0, "1 Mill Way,Old,Town,Leeds,GB,L1", "1 Mill Way", ",Old,Town", "001122"),
            (1, None, "1 Mill Way", None, None),
            (2, None, None, None, None),
        ]
    )


def test_current_month_refund_is_matched_via_prior_year_sale(run):
    payment = {
        "scheme": "Mastercard",
        "tran_first_ref": "P",
        "transactioncurrency": "GBP",
    }
    refund = {
        "transactiontype": "Refund",
        "postingtime": datetime(2024, 5, 2),
        "interchange": Decimal("-0.05"),
    }
    records = [
        make_clearing_line(arn="1" * 23, amount=1000, fee=5, fee_code=code)
        for code in (19, 29)
    ]
    month_to_date_df = run(
        "interchange_reconciliation_month_to_date",
        postings=[
            sale(1, arn="1" * 23, **payment),
            sale(2, arn="2" * 23, **payment, **refund),
        ],
        landed_files=[
            make_landed_file("IP755120-AA.txt", "\n".join(records), "clearing")
        ],
        lookup_files=make_lookup_rows(currency_codes=["GBP,701,2,Pound"]),
    )
    assert row_counts(
        month_to_date_df,
        "transactiontype",
        "reason",
        "clearing_count",
        "clearing_fee_gbp",
    ) == {("Refund", "ROUNDING", 1, Decimal("-0.05")): 1}


def test_ledger_reconciliation_assigns_each_match_status(run):
    postings = [sale(n) for n in (1, 1, 2, 3, 4, 5)] + [
        sale(6, transactiontype="refund"),
        sale(7, None),
    ]
    postings.append(sale(8, transactionid="T5", transactionstatus="Declined"))
    ledger_entries = [(1, 0, 1000), (2, 0, 1001), (3, 0, 1000), (3, 1, 250)]
    ledger_entries += [(4, 11, 1), (5, 0, 1000), (6, 1, 1000), (7, 0, 5)]
    ledger = [
        {
            "transaction_id": n,
            "external_ref": f"T{payment_id}",
            "event_type_id": type_id,
            "amount_minor_units": pence,
        }
        for n, (payment_id, type_id, pence) in enumerate(ledger_entries)
    ]
    assert sorted(
        row_counts(
            run(
                "reconcile_ledger_with_postings",
                postings=postings,
                ledger_events=ledger,
            )
        ).elements()
    ) == [
        ("T1", 1, 10, 1, 10, "MATCHED"),
        ("T2", 2, 10, 1, Decimal("10.01"), "AMOUNT_DIFFERS"),
        ("T3", 3, 10, 2, 7.5, "BOOKED_AGAIN"),
        ("T4", 4, 10, 0, None, "LAKE_ONLY"),
        ("T5", None, None, 1, 10, "LEDGER_ONLY"),
        ("T6", 6, -10, 1, -10, "MATCHED"),
        ("T7", 7, None, 1, Decimal("0.05"), "NO_AMOUNT"),
    ]


def test_months_over_dispute_limit_resets_at_limit_or_after_inactive_month(run):
    months = [(2023, 11), (2023, 12), (2024, 1), (2024, 2), (2024, 3), (2024, 5)]
    counts = zip(months, [1, 0, 3, 2, 1, 0], [1, 1, 2, 1, 1, 1])
    txns = [
        (month, txn_type)
        for month, sales, disputes in counts
        for txn_type in ["Sale"] * sales + ["dispute"] * disputes
    ]
    postings = [
        sale(n, transactiontype=txn_type, postingtime=datetime(*month, 9))
        for n, (month, txn_type) in enumerate(txns)
    ]
    ratios = (
        run("merchant_dispute_ratios", 5_000, postings=postings * 2)
        .orderBy("period_start")
        .collect()
    )
    assert [row.dispute_ratio for row in ratios] == [1, None, 2 / 3, 0.5, 1, None]
    assert [row.months_over_limit for row in ratios] == [1, 2, 3, 0, 1, 1]


def test_funnel_uses_latest_application_record_with_phases_in_time_order(run):
    def make_application_line(name, *minutes):
        start_times = [
            "" if minute is None else f"2024-03-10 02:{minute:02d}:00"
            for minute in minutes
        ]
        return ",".join(
            [name, "Shop", "Web", "", "", *start_times, *[""] * (8 - len(start_times))]
        )

    lines = [
        make_application_line("A", 0),
        make_application_line("A", 0, 1),
        make_application_line("B", 0, 5, 3),
        make_application_line("C", 7, 7),
    ]
    lines += [make_application_line("D"), make_application_line("", 0, 9)]
    funnel_df = run("onboarding_funnel", landed_files=[sheet("onboarding", *lines)])
    assert sorted(row_counts(funnel_df)) == [
        (date(2024, 3, 1), "Web", "awaiting_documents", 3, 1, 1, 120, 120),
        (date(2024, 3, 1), "Web", "initiated", 3, 3, 0, None, None),
        (date(2024, 3, 1), "Web", "quotation", 3, 3, 3, 60, 180),
    ]


def test_financial_mart_rebuilds_only_dates_with_new_postings(
    spark, tmp_path, warehouse
):
    def update_mart(*postings):
        rows = [
            sale(
                n,
                postingtime=datetime(2024, 5, posting_day),
                recorded_at=datetime(2024, 5, recorded_day),
            )
            for n, posting_day, recorded_day in postings
        ]
        append_rows(tmp_path / "in", "postings", rows)
        mart_df = JOBS["update_financial_mart"](
            spark, data_dir, warehouse.root.path
        ).orderBy("transactiondate")
        return [(row.turnover, row.load_run) for row in mart_df.collect()]

    data_dir = write_input_tables(tmp_path / "in")
    assert update_mart((1, 1, 1), (2, 2, 3), (3, 3, 3)) == [(10, 1), (10, 1), (10, 1)]
    assert (
        update_mart((4, 1, 9), (5, 3, 3))
        == update_mart()
        == [(20, 2), (10, 1), (20, 2)]
    )
