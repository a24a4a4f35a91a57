-- The account managers of each business's month.
-- uses: combined_revenue_details, lookup_rows
WITH spans AS (SELECT * REPLACE (coalesce(enddate, DATE '2024-05-20') AS enddate) FROM business_history),
channels AS (
    SELECT
        c[1] AS partner, c[2] AS channel2,
        try_cast(c[3] AS DATE) AS since, coalesce(try_cast(c[4] AS DATE), DATE '9999-12-31') AS until
    FROM lookup_rows
    WHERE name = 'partner_channels'
)
SELECT
    period_start, d.bid, channel2,
    coalesce(CASE lower(channel2) WHEN 'direct' THEN m.holder WHEN 'referral' THEN s.holder END, '')
        AS merchant_account_manager,
    coalesce(CASE lower(channel2) WHEN 'iso' THEN m.holder WHEN 'referral' THEN m.holder END, '')
        AS partner_account_manager
FROM (SELECT DISTINCT period_start, bid FROM combined_revenue_details) d
LEFT JOIN merchants ON merchant_id = d.bid
LEFT JOIN (FROM spans WHERE kind = 'manager') m ON m.bid = d.bid AND period_start BETWEEN m.startdate AND m.enddate
LEFT JOIN (FROM spans WHERE kind = 'secondary') s ON s.bid = d.bid AND period_start BETWEEN s.startdate AND s.enddate
LEFT JOIN channels ON partner = partner_id AND period_start BETWEEN since AND until
