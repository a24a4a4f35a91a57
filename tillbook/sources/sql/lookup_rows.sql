-- The good records of the lookups, with their cells as text.
-- uses: csv_cells
SELECT path AS name, line_no, c
FROM csv_cells
WHERE feed = 'lookup' AND CASE
    WHEN path IN ('billing_events', 'card_types', 'ica_map') THEN len(c) = 3
    WHEN path IN ('bin_map', 'product_cards') THEN len(c) = 5
    WHEN path = 'currency_codes' THEN len(c) = 4 AND coalesce(c[3], '0') SIMILAR TO '-?\d+'
    WHEN path = 'reason_codes' THEN len(c) = 3 AND coalesce(c[2], '0') SIMILAR TO '-?\d+'
    WHEN path = 'reason_sub_codes' THEN len(c) = 3 AND coalesce(c[3], '0') SIMILAR TO '-?\d+'
    WHEN path = 'transaction_classes' THEN len(c) = 2 AND coalesce(c[1], '0') SIMILAR TO '-?\d+'
    WHEN path = 'mastercard_products' THEN len(c) = 4 AND coalesce(c[4], '0') SIMILAR TO '(?i)0|1|true|false'
    WHEN path = 'visa_countries' THEN len(c) = 3 AND coalesce(c[3], '0') SIMILAR TO '(?i)0|1|true|false'
    WHEN path = 'jurisdictions'
        THEN len(c) = 5 AND concat_ws(',', '', c[2], c[4], c[5]) SIMILAR TO '(?i)(,(0|1|true|false))*'
    WHEN path = 'partner_channels' THEN len(c) = 4
        AND (c[3] IS NULL OR try_cast(c[3] AS DATE)::VARCHAR = c[3])
        AND (c[4] IS NULL OR try_cast(c[4] AS DATE)::VARCHAR = c[4])
END
