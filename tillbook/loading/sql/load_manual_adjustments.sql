-- The earlier adjustments, and the good lines of the new sheets as one upload.
-- uses: sheet_rows
SELECT created_at, period, type, bid, comment, revenue, cos FROM adjustments
UNION ALL
SELECT
    TIMESTAMP '2024-05-20 09:00:00', try_cast(c[1] AS DATE), c[2], try_cast(c[3] AS BIGINT), c[4],
    try_cast(c[5] AS DECIMAL(18, 2)), try_cast(c[6] AS DECIMAL(18, 2))
FROM sheet_rows
WHERE feed = 'adjustments' AND fault IS NULL
