-- Every cell of the lookups' good records, as the text of its typed value.
-- uses: lookup_rows
WITH layouts (name, columns) AS (VALUES
    ('billing_events', ['event_id', 'billing_cycle', 'recovery']),
    ('bin_map', ['invoice_account', 'bin', 'product', 'processor', 'settlement_entity']),
    ('card_types', ['card_name', 'credit_debit', 'consumer_commercial']),
    ('currency_codes', ['alphabetic_code', 'numeric_code', 'minor_unit', 'currency']),
    ('ica_map', ['ica', 'product', 'processor']),
    ('jurisdictions', ['country_name', 'sepa', 'territory_of', 'mc', 'visa']),
    ('mastercard_products', ['product_id', 'consumer_or_commercial', 'debit_or_credit', 'is_maestro']),
    ('partner_channels', ['partner_id', 'channel2', 'startrange', 'endrange']),
    ('product_cards', ['scheme', 'afs', 'productid', 'productsubtype', 'card_category']),
    ('reason_codes', ['reason_code', 'tran_type', 'description']),
    ('reason_sub_codes', ['reason_code', 'reason_sub_code', 'tran_type']),
    ('transaction_classes', ['trans_class_id', 'description']),
    ('visa_countries', ['country', 'jurisdiction', 'is_micro_state'])
),
cells AS (
    SELECT name, line_no, unnest(layouts.columns) AS column_name, unnest(c) AS cell
    FROM lookup_rows JOIN layouts USING (name)
)
SELECT name AS lookup_name, line_no, column_name, CASE
    WHEN column_name IN ('minor_unit', 'tran_type', 'trans_class_id') THEN try_cast(cell AS INTEGER)::VARCHAR
    WHEN column_name IN ('sepa', 'mc', 'visa', 'is_maestro', 'is_micro_state') THEN try_cast(cell AS BOOLEAN)::VARCHAR
    ELSE cell
END AS value
FROM cells
