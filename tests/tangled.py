"""Generate small random test tables with a high rate of edge cases.

Keys are drawn from narrow ranges, so both sides of every join have duplicate keys. Nullable columns
include nulls, amounts include negative and zero values, and dates cluster around the reports' cutoffs.
All data is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.printouts import make_clearing_line
from tests.support import make_landed_file
from tillbook.plans.adjustments import MEASURES
from tillbook.plans.finance import REVENUE_TYPES

DAYS = [
    date(2024, 5, 20) - timedelta(days)
    for days in (1, 5, 20, 29, 30, 31, 45, 46, 60, 61, 71, 140, 141, 270)
]
BUSINESS_IDS = [1, 2, 3, 4, 999991, 999993]
COUNTRIES = ["Albia", "ALBIA", "Brevia", "Corvia", "Dunia", "Farland"]
CURRENCIES = ["GBP", "GBP", "gbp", "EUR", "QDN"]
NAMES = ["Ann", "ann", "Bo", "Éva", ""]

LOOKUPS = {
    "billing_events": [
        "E1,Weekly,Absorbed",
        'E1,Monthly,"Partly, by plan"',
        "E2,,",
        ",Daily,NULL",
        "E3,short",
    ],
    "bin_map": [
        "ACC-100,001,ATM,,North",
        "ACC-100,001,,SOUTH,",
        "ACC-300,002,,,",
        "ACC-200,,ACQ,,",
    ],
    "card_types": [
        "Gold,Credit,Consumer",
        "Gold,Credit,Consumer",
        "Gold,,Commercial",
        "Plain,Debit,",
        ",Debit,",
    ],
    "currency_codes": [
        "GBP,701,2,Pound",
        "EUR,702,0,Euro",
        "QDN,088,3,Dinar",
        "QDN,88,,Old dinar",
        "QXX,1,two,Bad",
    ],
    "ica_map": ["07,ACQ,North", "07,,SOUTH", "7,ATM,NORTH "],
    "jurisdictions": [
        "Albia,1,NULL,1,0",
        "Albia,1,NULL,0,1",
        "Brevia,TRUE,,1,0",
        "Corvia,0,,1,0",
        "Dunia,,,1,0",
        "Dunia,0,,1,0",
    ],
    "mastercard_products": [
        "A,COMMERCIAL,Debit,TRUE",
        "a,,CREDIT,",
        "S1,CONSUMER,DEBIT,FALSE",
        "Q,,,maybe",
    ],
    "partner_channels": [
        "P1,Direct,2020-01-01,2024-03-01",
        "P1,ISO,2024-03-01,",
        "P2,referral,2020-01-01,",
        "P2,Bank,,",
        "P2,ISO,2024-02-30,",
    ],
    "product_cards": [
        "VI,D,A^,,CONDEB",
        "VI,D,A,,BIZDEB",
        "MC,C,S1,TR,COMCRED",
        "MC,D,^a^,,",
    ],
    "reason_codes": [
        "R1,45,Suspected FRAUD",
        "R2,45,Charged twice",
        "R2,45,Never came",
        "R2,46,Fraud",
        "R3,45,",
    ],
    "reason_sub_codes": ["R2,1,45", "R2,1,45", "R2,2,46", "R1,1,45"],
    "transaction_classes": ["1,Web", "-2,Web", "-2,Counter", "6,Payout", ",Phone"],
    "visa_countries": [
        "Albia,DOMESTIC,FALSE",
        "Brevia,europe_eea,TRUE",
        "Corvia,EUROPE_EEA,",
        "Dunia,EUROPE_OTHERS,0",
    ],
}


class RandomRowGenerator(random.Random):
    def any(self, *options):
        return None if self.random() < 0.08 else self.choice(options)

    def money(self):
        return self.any(
            *map(Decimal, ("0.00", "0.01", "5.00", "-5.00", "5.99", "12.35", "333.33"))
        )

    def moment(self):
        time_of_day = self.choice(
            [
                timedelta(0),
                timedelta(hours=2, minutes=30),
                timedelta(days=1, microseconds=-1),
            ]
        )
        return datetime.combine(self.choice(DAYS), datetime.min.time()) + time_of_day

    def payment(self):
        return self.any(*(f"T{n}" for n in range(90)))

    def arn(self):
        return f"7{self.randrange(120):022d}"

    def posting(self, number):
        amount_cols = (
            "transactionamount",
            "transactionamountgbp",
            "interchange",
            "interchangegbp",
            "totalrevenuegbp",
        )
        fee_cols = (
            "incomeamountgbp",
            "transactionfeegbp",
            "schemefeesgbp",
            "nonsales_schemefeesgbp",
        )
        rare_type = self.choice(
            [txn_type for txn_types in REVENUE_TYPES.values() for txn_type in txn_types]
        )
        return {
            "datalakeid": number,
            "transactionid": self.payment(),
            "principalid": self.any(*range(160)),
            "arn": self.any(self.arn()),
            "tran_first_ref": self.payment(),
            "postingtime": self.moment(),
            "recorded_at": self.moment(),
            "businessid": self.any(*BUSINESS_IDS),
            "relationship": self.any("Direct", "DIRECT", "Direct "),
            "firsttransactiondate": self.any(DAYS[-1]),
            "mid": self.any(1, 2, 3, 99),
            "mcc": self.any("5411", "0742", "4121"),
            "merchantcountrycode": self.any("GB", "gb"),
            "merchantcountry": self.any(*COUNTRIES),
            "cardissuecountry": self.any(*COUNTRIES),
            "scheme": self.any("Visa", "Mastercard", "MASTERCARD"),
            "product": self.any("CNP", "cnp", "CP"),
            "cardproduct": self.any("Gold", "Plain", "Other"),
            "transactionclass": self.any("Web", "Web", "Counter", "Payout", "Phone"),
            "transactiontype": self.any(
                "Sale",
                "Sale",
                "SALE",
                "Sale with Cashback",
                "Refund",
                "Representment",
                rare_type,
            ),
            "transactionstatus": self.any(
                "Paid",
                "Paid",
                "paid",
                "Reserved",
                "Commissioned",
                "Pending",
                "Declined",
            ),
            "transactioncurrency": self.any(*CURRENCIES),
            "customergppercent": self.any(
                Decimal("0.0001"), Decimal("-33.3333"), Decimal("50")
            ),
            **{name: self.money() for name in (*amount_cols, *fee_cols)},
        }

    def authorisation(self, number):
        return {
            "principalid": number,
            "transactionid": self.payment(),
            "transactiontype": self.any(1, 1, 2),
            "starttime": self.any(self.moment()),
            "merchant_id": self.any(*BUSINESS_IDS),
            "authcurrency": self.any(*CURRENCIES),
            "authamountgbp": self.money(),
            "other_amount": self.any(0, 5, -1005, 2000),
            "scheme": self.any("VI", "MC", "AM"),
            "afs": self.any("C", "D", "h"),
            "productid": self.any("A", "a", "S1", None),
            "productsubtype": self.any("", "TR"),
            "intchg_rate_tier": self.any("T1", "T2"),
            "protocolversion": self.any("", "2.1", None),
            "cust_email": self.any(
                "", " a@shop.example ", 'say "hi",\r\nbye\\', "NULL"
            ),
            "dispute_reason": self.any("R1", "R2", "R2", "R3"),
            "dispute_condition": self.any("1", "1", "2"),
        }

    def capture(self, number):
        charge_cols = (
            "totalincomegbp",
            "markupamount",
            "markupamountgbp",
            "interchangeamountgbp",
            "markupfixedfee",
        )
        return {
            "transactioncaptureid": number * 1000,
            "principalid": self.any(*range(170)),
            "recorded_at": self.moment(),
            "transactionfeegbp": self.any(Decimal("0.02")),
            "incomefixedfee": self.any(Decimal("0.05")),
            "incomevariable": self.any(Decimal("1.2345")),
            **{name: self.money() for name in charge_cols},
        }

    def event(self, number):
        return {
            "transaction_id": number,
            "txn_first_id": self.any(*range(130)),
            "event_type_id": (
                0
                if number < 120
                else self.choice([11, 11, 12, 13, 61, 71, 71, 73, 74, 77, 79, 8])
            ),
            "external_ref": self.payment(),
            "source_ref": self.any("1", "2", ""),
            "description": self.any("Noted", "", 'Two\nlines, "quoted"\r', None),
            "amount_minor_units": self.any(0, 1999, -5),
            "transaction_time": self.moment(),
            "account_group_id": self.any(*range(100, 125)),
            "recorded_at": self.moment(),
        }

    def merchant(self, number):
        address_cols = (
            "address_line1",
            "address_line2",
            "address_line3",
            "address_line4",
            "city",
            "country_code",
            "zip",
        )
        return {
            "merchant_id": number,
            "merchant_name": self.any("", ' "Zo", Ltd '),
            "merchant_type": self.choice([6, 6, 15]),
            "is_active": self.any(True, False),
            "legal_entity_id": self.choice([0, 10, 10, 17]),
            "legal_entity": self.any("NORTH", "SOUTH"),
            "channel": self.any("Direct"),
            "partner_id": self.any("P1", "P2"),
            "firsttransactiondate": self.any(date(2023, 12, 31), date(2024, 1, 1)),
            "partner_manager_name": self.any(*NAMES),
            **{
                name: self.any("", " ", " 1 Row ", "Yard,,", ",Hill")
                for name in address_cols
            },
        }

    def terminal(self):
        return {
            "terminal_id": self.any("K1", "k1", "K2", "K3"),
            "acquirer_id": self.any(9, 10, 17, 3),
            "terminal_status": self.any(1, 1, 2),
            "trans_class_id": self.any(-2, 1),
            "mid": self.any("1", "02", "3", " 4", "17"),
            "country_code": self.any("GB", "gb", "GB "),
        }

    def store(self, number):
        payees = [
            {
                "payee_id": self.any(1, 2),
                "bank_sortcode": self.any("00-11 22"),
                "bank_account_number": f"{number}/{n}",
            }
            for n in range(self.randrange(4))
        ]
        return {
            "store_id": number,
            "merchant_id": self.any(*range(1, 12)),
            "status": self.any(2, 2, 2, 0),
            "golive_date": self.any(self.moment()),
            "closed_suspended_dt": self.any(self.moment()),
            "channel": self.any("", "ISO"),
            "terminals": self.any(
                [self.any(self.terminal()) for _ in range(self.randrange(5))]
            ),
            "account_group_id": 100 + number,
            "account_group_type": self.any("A", "a", "A "),
            "payment_account_group_id": self.any(*range(100, 126)),
            "currency_code_alpha3": self.any(*CURRENCIES),
            "owner_ref": self.any(
                "1",
                "0" * 30 + "2",
                "+3",
                "3 ",
                "3\n",
                "٣",
                "9" * 19,
                str(2**63 - 1),
                "",
            ),
            "payees": self.any([self.any(payee) for payee in payees]),
        }

    def snapshot(self, number):
        return {
            "id": number,
            "loaded_at": self.moment(),
            "filename": "snapshot.csv",
            "bid": self.any(*BUSINESS_IDS),
            "partner_manager_name": self.any("Ann", "Ann", "Ann", "ann"),
            "partner_manager_name_secondary": self.any("Bo"),
        }

    def span(self, _):
        return {
            "bid": self.choice(BUSINESS_IDS),
            "kind": self.choice(["manager", "secondary", "legal_entity"]),
            "holder": self.any(*NAMES),
            "startdate": self.choice(DAYS[-5:]),
            "enddate": self.any(None, self.choice(DAYS)),
        }

    def adjustment(self, _):
        return {
            "created_at": datetime(2024, 5, self.choice([1, 2, 2])),
            "period": self.any(
                date(2023, 12, 1), date(2024, 4, 1), date(2024, 4, 15), date(2024, 6, 1)
            ),
            "type": self.any("FX", "fx ", *(types[-1] for types in MEASURES.values())),
            "bid": self.any(*BUSINESS_IDS),
            "comment": self.any("", "Rebate"),
            "revenue": self.money(),
            "cos": self.money(),
        }

    def rate(self, _):
        return {
            "rate_date": self.choice(DAYS),
            "from_currency": self.choice(CURRENCIES),
            "to_currency": self.choice(["GBP", "EUR", "eur"]),
            "rate": self.any(Decimal("0.5"), Decimal("1.16748421")),
        }

    def clearing_record(self):
        return make_clearing_line(
            arn=self.arn(),
            amount=self.choice([500, 1235, -500]),
            fee=self.choice([0, 1, 500]),
            fee_code=self.choice([19, 19, 29, 29, 0]),
            currency_code=self.choice([701, 702, 88, 999]),
            extended_indicator=self.choice([0, 1]),
            extended_fee=self.choice([5, 12345, -7]),
        )

    def sheet(self, feed, make_row):
        lines = (
            ",".join("" if value is None else str(value) for value in make_row())
            for _ in range(60)
        )
        return make_landed_file(
            f"{feed}/sheet.csv",
            "﻿header\r\n" + "\r\n".join(lines) + "\r\n\r\ntoo,short",
            feed,
        )

    def landed_files(self):
        def make_visa_fee_row():
            account = self.any("ACC-100", "ACC-200", "ACC-300")
            codes = (
                self.any("001", "002"),
                self.any(None, "001", "003"),
                self.any("E1", "E2"),
            )
            billing_status = self.any("CURRENT BILLING", "Previously Collected", "Held")
            return (
                self.any(*DAYS),
                account,
                *codes,
                self.any(*CURRENCIES),
                billing_status,
                self.money(),
                self.money(),
            )

        def make_mastercard_fee_row():
            codes = (
                self.any("07", "7"),
                self.any("E1", "E2"),
                self.any(*CURRENCIES),
                self.any("GCMS", "gcms "),
            )
            return self.any(*DAYS, "soon"), "0001", *codes, self.money(), self.money()

        def make_non_sale_fee_row():
            return (
                self.any(2023, 2024),
                self.any(4, 13),
                self.any(*BUSINESS_IDS),
                self.any("1.50"),
                self.any("2", "-1.5"),
            )

        clearing_files = [
            make_landed_file(
                f"in/IP755120-AA.{n}.txt",
                "\n".join(self.clearing_record() for _ in range(50)),
                "clearing",
            )
            for n in range(3)
        ]
        row_factories = {
            "visa_fees": make_visa_fee_row,
            "mastercard_fees": make_mastercard_fee_row,
            "non_sale_fees": make_non_sale_fee_row,
        }
        return [
            *clearing_files,
            *(self.sheet(feed, make_row) for feed, make_row in row_factories.items()),
        ]


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    generator = RandomRowGenerator(seed)

    def generate_rows(make_row, count):
        return [make_row(number) for number in range(count)]

    def add_duplicates(rows):
        return rows + generator.choices(rows, k=len(rows) // 3)

    postings = generate_rows(generator.posting, 500)
    # Add offsetting postings that aggregate into the same daily mart row as the originals.
    postings += [
        {
            **row,
            "datalakeid": 1000 + row["datalakeid"],
            "transactionamountgbp": -(row["transactionamountgbp"] or 0),
        }
        for row in postings
        if row["postingtime"].year == 2023 and row["businessid"] == 2
    ]
    return {
        "postings": add_duplicates(postings),
        "authorisations": generate_rows(generator.authorisation, 150),
        "captures": generate_rows(generator.capture, 220),
        "ledger_events": generate_rows(generator.event, 900),
        "merchants": [
            generator.merchant(number) for number in (1, 2, 3, *range(5, 11), 999993)
        ],
        "stores": generate_rows(generator.store, 24),
        "manager_snapshots": generate_rows(generator.snapshot, 160),
        "business_history": add_duplicates(generate_rows(generator.span, 45)),
        "adjustments": add_duplicates(generate_rows(generator.adjustment, 200)),
        "fx_rates": add_duplicates(generate_rows(generator.rate, 150)),
        "landed_files": add_duplicates(generator.landed_files()),
        "lookup_files": [
            {"name": name, "content": "\n".join(["header", *lines])}
            for name, lines in LOOKUPS.items()
        ],
    }
