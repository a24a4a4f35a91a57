"""DDL schemas for the input tables."""

SCHEMAS = {
    "postings": """
        datalakeid bigint, transactionid string, principalid bigint, arn string, tran_first_ref string,
        postingtime timestamp_ntz, recorded_at timestamp_ntz,
        businessid bigint, businessname string, partnername string, pricingplan string, relationship string,
        firsttransactiondate date, mid bigint, terminalid string, mcc string,
        merchantcountrycode string, merchantcountry string, cardissuecountry string, regionality string,
        scheme string, product string, cardproduct string, transactionclass string,
        transactiontype string, transactionstatus string, transactioncurrency string,
        transactionamount decimal(18,2), transactionamountgbp decimal(18,2),
        interchange decimal(18,2), interchangegbp decimal(18,2),
        totalrevenuegbp decimal(18,2), incomeamountgbp decimal(18,2), transactionfeegbp decimal(18,2),
        schemefeesgbp decimal(18,2), nonsales_schemefeesgbp decimal(18,2), customergppercent decimal(9,4)
    """,
    "authorisations": """
        principalid bigint, transactionid string, transactiontype int, starttime timestamp_ntz,
        merchant_id bigint, store_id bigint, authcurrency string, authamountgbp decimal(18,2), other_amount bigint,
        scheme string, afs string, productid string, productsubtype string, intchg_rate_tier string,
        protocolversion string, cust_email string, auth_code string, auth_message string,
        dispute_reason string, dispute_condition string
    """,
    "captures": """
        transactioncaptureid bigint, principalid bigint, recorded_at timestamp_ntz,
        totalincomegbp decimal(18,2), markupamount decimal(18,2), markupamountgbp decimal(18,2),
        transactionfeegbp decimal(18,2), incomefixedfee decimal(18,2), markupfixedfee decimal(18,2),
        interchangeamountgbp decimal(18,2), incomevariable decimal(9,4), markupvariable decimal(9,4),
        interchangeratedescriptor string
    """,
    "ledger_events": """
        transaction_id bigint, txn_first_id bigint, event_type_id int, external_ref string, source_ref string,
        description string, amount_minor_units bigint, transaction_time timestamp_ntz, account_group_id bigint,
        recorded_at timestamp_ntz
    """,
    "merchants": """
        merchant_id bigint, merchant_name string, merchant_type int, is_active boolean,
        legal_entity_id int, legal_entity string, merchant_proprietor_type string, merchant_reg_number string,
        address_line1 string, address_line2 string, address_line3 string, address_line4 string,
        city string, country_code string, zip string, channel string,
        partner_id string, partner_name string, superpartner string, mcc string, firsttransactiondate date,
        partner_manager_name string, partner_manager_name_secondary string
    """,
    "stores": """
        store_id bigint, merchant_id bigint, status int, golive_date timestamp_ntz,
        closed_suspended_dt timestamp_ntz, channel string,
        terminals array<struct<
            terminal_id string, acquirer_id int, terminal_status int, trans_class_id int, mid string,
            country_code string
        >>,
        account_group_id bigint, account_group_type string, payment_account_group_id bigint,
        currency_code_alpha3 string, owner_ref string,
        payees array<struct<payee_id bigint, bank_sortcode string, bank_account_number string>>
    """,
    "manager_snapshots": """
        id bigint, loaded_at timestamp_ntz, filename string, bid bigint, merchant_name string,
        partner_manager_name string, partner_manager_name_secondary string
    """,
    "business_history": "bid bigint, kind string, holder string, startdate date, enddate date",
    "adjustments": """
        created_at timestamp_ntz, period date, type string, bid bigint, comment string,
        revenue decimal(18,2), cos decimal(18,2)
    """,
    "fx_rates": "rate_date date, from_currency string, to_currency string, rate decimal(18,8)",
    "landed_files": """
        path string, feed string, received_at timestamp_ntz, subject string, sender string, content string
    """,
    "lookup_files": "name string, content string",
}
