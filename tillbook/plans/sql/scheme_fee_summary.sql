-- Both schemes' fees by month, product, processor and way of settlement, with each invoice line once.
-- uses: visa_invoice_analysis, mastercard_invoice_analysis
WITH readings AS (
    SELECT
        path, line_no, invoice_date, 'Visa' AS scheme, product, processor, recovery, rate, cost_gbp, vat_gbp,
        settlement_status AS settlement
    FROM visa_invoice_analysis
    UNION ALL
    SELECT
        path, line_no, billing_cycle_date, 'Mastercard', product, processor, recovery, rate, service_gbp, vat_gbp,
        if(paid_by_settlement, 'Taken from settlement', 'Paid by hand')
            || if(own_processor, ' for own processing', ' for others')
    FROM mastercard_invoice_analysis
),
lines AS (
    SELECT *, count(*) OVER (PARTITION BY path, line_no) > 1 AS is_ambiguous
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY path, line_no ORDER BY rate DESC, product DESC, processor DESC, recovery DESC, settlement DESC
    ) = 1
)
SELECT
    date_trunc('month', invoice_date)::DATE AS period_start, scheme, product, processor, recovery, settlement,
    count(*) AS line_count, count(*) FILTER (is_ambiguous) AS ambiguous_lines, count(*) - count(rate) AS unpriced_lines,
    sum(coalesce(cost_gbp, 0)) AS cost_gbp, sum(coalesce(vat_gbp, 0)) AS vat_gbp
FROM lines
GROUP BY ALL
