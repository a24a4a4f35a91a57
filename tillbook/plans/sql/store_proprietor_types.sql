-- The live stores that a live British terminal points at.
WITH named AS (
    SELECT t.mid
    FROM (SELECT unnest(terminals) AS t FROM stores)
    WHERE t.terminal_status = 1 AND t.country_code ILIKE 'gb'
)
SELECT store_id, merchant_proprietor_type
FROM stores LEFT JOIN merchants USING (merchant_id)
WHERE status = 2 AND (store_id::VARCHAR IN (FROM named) OR merchant_id::VARCHAR IN (FROM named))
