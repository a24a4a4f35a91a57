-- The figures on the 72 lines of the Mastercard form, without the captions.
-- uses: mastercard_acceptance_counts, mastercard_quarterly_summary
WITH figures AS (
    SELECT line_no, total AS item_count, NULL AS volume_gbp
    FROM mastercard_acceptance_counts
    JOIN (VALUES
        (10, 'merchants'), (11, 'new_merchants'), (12, 'lost_merchants'),
        (13, 'locations'), (14, 'new_locations'), (15, 'lost_locations'),
        (16, 'pos_terminals'), (17, 'pos_terminals'), (18, 'pos_terminals'), (19, 'pos_locations'),
            (20, 'pos_terminals')
    ) places (line_no, metric) USING (metric)
    UNION ALL
    SELECT
        if(debit_credit = 'CREDIT', 30, 55) + if(transactiontype ILIKE 'refund', 14, 0)
            + CASE jurisdiction WHEN 'Domestic' THEN 0 WHEN 'INTRA_SEPA' THEN 1 ELSE 2 END,
        sum(transaction_count)::BIGINT, sum(amount_gbp)
    FROM mastercard_quarterly_summary
    WHERE posting_year = 2024 AND posting_quarter = 1
    GROUP BY 1
)
SELECT line_no::INTEGER AS line_no, item_count, volume_gbp
FROM range(1, 73) AS form (line_no) LEFT JOIN figures USING (line_no)
