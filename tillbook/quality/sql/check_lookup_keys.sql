-- The records, nulls and repeats of each lookup key.
-- uses: lookup_rows
WITH declared (name, key_name, one, other) AS (VALUES
    ('bin_map', 'invoice_account|bin', 1, 2),
    ('billing_events', 'event_id', 1, 1),
    ('currency_codes', 'alphabetic_code', 1, 1),
    ('currency_codes', 'numeric_code', 2, 2),
    ('mastercard_products', 'product_id', 1, 1),
    ('visa_countries', 'country', 1, 1)
),
keys AS (
    SELECT name, key_name, c[one] || chr(10) || c[other] AS value, count(line_no) AS n
    FROM declared LEFT JOIN lookup_rows USING (name)
    GROUP BY ALL
)
SELECT
    name AS lookup_name, key_name,
    sum(n)::BIGINT AS row_count,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
    count(value) FILTER (n > 1) AS repeated_keys,
    sum(if(value IS NOT NULL AND n > 1, n, 0))::BIGINT AS repeated_rows
FROM keys
GROUP BY ALL
