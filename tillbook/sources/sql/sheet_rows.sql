-- The records of the CSV feeds, with their cells as text and their fault or null.
-- In a layout, t is text, i a whole number, m money, d a date and s a time.
-- uses: csv_cells
WITH layouts (feed, kinds) AS (VALUES
    ('visa_fees', 'dttttttmm'),
    ('mastercard_fees', 'dtttttmm'),
    ('adjustments', 'dtitmm'),
    ('non_sale_fees', 'iiimm'),
    ('onboarding', 'tttiissssssss')
)
SELECT path, feed, line_no, c, CASE
    WHEN len(c) <> length(kinds) THEN 'cells'
    WHEN NOT list_bool_and([
        c[n] IS NULL OR CASE kinds[n]
            WHEN 'i' THEN c[n] SIMILAR TO '-?\d+'
            WHEN 'm' THEN c[n] SIMILAR TO '-?\d+(\.\d\d?)?'
            WHEN 'd' THEN try_strptime(c[n], '%Y-%m-%d') IS NOT NULL
            WHEN 's' THEN try_strptime(c[n], '%Y-%m-%d %H:%M:%S') IS NOT NULL
            ELSE true
        END
        FOR n IN generate_series(1, len(c))
    ]) THEN 'value'
END AS fault
FROM csv_cells JOIN layouts USING (feed)
