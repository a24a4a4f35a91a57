-- Mastercard invoice lines in pounds, with their product and way of payment.
-- uses: load_mastercard_fee_invoices, lookup_rows
SELECT
    path, i.line_no, billing_cycle_date, rate,
    coalesce(total_charge::DECIMAL(20, 2) * rate, 0) AS service_gbp,
    coalesce(vat_charge::DECIMAL(20, 2) * rate, 0) AS vat_gbp,
    service_gbp + vat_gbp AS total_gbp,
    m.c[2] AS product, m.c[3] AS processor, e.c[2] AS billing_cycle, e.c[3] AS recovery,
    printf('%s - %s - %s', product, collection_method, processor) AS reporting_summary,
    (collection_method ILIKE 'gcms') IS TRUE AS paid_by_settlement,
    (processor ILIKE 'north') IS TRUE AS own_processor
FROM load_mastercard_fee_invoices i
LEFT JOIN (FROM lookup_rows WHERE name = 'ica_map') m ON m.c[1] = activity_ica
LEFT JOIN (FROM lookup_rows WHERE name = 'billing_events') e ON e.c[1] = event_id
LEFT JOIN (FROM fx_rates WHERE to_currency ILIKE 'gbp')
    ON upper(from_currency) = upper(currency) AND rate_date = billing_cycle_date
