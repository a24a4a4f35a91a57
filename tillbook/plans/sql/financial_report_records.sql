-- The daily financial mart in pounds.
-- uses: financial_report_in_full
SELECT * EXCLUDE (turnover_in_currency, interchange_in_currency, esamount, esgrossincome) FROM financial_report_in_full
