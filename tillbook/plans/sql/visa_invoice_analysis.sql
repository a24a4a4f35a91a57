-- Visa invoice lines in pounds, with their product and settling party.
-- uses: load_visa_fee_invoices, lookup_rows
SELECT
    path, i.line_no, invoice_date, invoice_account, rate,
    coalesce(total, 0)::DECIMAL(20, 2) * rate AS cost_gbp,
    coalesce(tax, 0)::DECIMAL(20, 2) * rate AS vat_gbp,
    coalesce(b.c[2], entity_id) AS bin,
    coalesce(b.c[3], own_product) AS product,
    coalesce(b.c[4], company) AS processor,
    coalesce(b.c[5], company) AS settlement_entity,
    e.c[2] AS billing_cycle, e.c[3] AS recovery,
    if(wording IS NULL, 'Check', wording || settlement_entity) AS settlement_status
FROM load_visa_fee_invoices i
LEFT JOIN (VALUES ('ACC-100', 'ACQ', 'NORTH'), ('ACC-200', 'ACQ', 'SOUTH')) own (invoice_account, own_product, company)
    USING (invoice_account)
LEFT JOIN (
    VALUES ('current billing', 'To be collected from '), ('previously collected', 'Previous Collected from ')
) wordings (billed, wording) ON billed = lower(current_or_previous)
LEFT JOIN (FROM lookup_rows WHERE name = 'bin_map') b
    ON b.c[1] = invoice_account AND b.c[2] = coalesce(mapping, entity_id)
LEFT JOIN (FROM lookup_rows WHERE name = 'billing_events') e ON e.c[1] = billing_line
LEFT JOIN (FROM fx_rates WHERE to_currency ILIKE 'gbp')
    ON upper(from_currency) = upper(billing_currency) AND rate_date = invoice_date
