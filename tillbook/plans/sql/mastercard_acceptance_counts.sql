-- The merchants, locations and terminals of the first quarter of 2024.
WITH outlets AS (
    SELECT
        merchant_id, store_id, len(terminals) > 0 AS equipped,
        status = 2 AND store_id IN (SELECT mid FROM postings WHERE date_trunc('quarter', postingtime) = '2024-01-01')
            AS active,
        status = 2 AND date_trunc('quarter', golive_date) = '2024-01-01' AS opened,
        status = 0 AND date_trunc('quarter', closed_suspended_dt) = '2024-01-01' AS closed
    FROM stores JOIN merchants USING (merchant_id)
    WHERE legal_entity_id IN (0, 10)
),
counters AS (
    SELECT store_id, t.terminal_id
    FROM (
        SELECT store_id, unnest(terminals) AS t
        FROM stores JOIN merchants USING (merchant_id)
        WHERE status = 2 AND merchant_type = 6
    )
    WHERE t.terminal_status = 1 AND t.acquirer_id = 10 AND t.trans_class_id = -2
)
SELECT 'merchants' AS metric, count(DISTINCT merchant_id) AS total FROM outlets WHERE active
UNION ALL
SELECT 'new_merchants', count(DISTINCT merchant_id)
FROM outlets WHERE merchant_id NOT IN (SELECT merchant_id FROM outlets WHERE opened IS NOT TRUE)
UNION ALL
SELECT 'lost_merchants', count(DISTINCT merchant_id)
FROM outlets WHERE merchant_id NOT IN (SELECT merchant_id FROM outlets WHERE closed IS NOT TRUE)
UNION ALL SELECT 'locations', count(*) FROM outlets WHERE active
UNION ALL SELECT 'new_locations', count(*) FROM outlets WHERE opened AND equipped
UNION ALL SELECT 'lost_locations', count(*) FROM outlets WHERE closed AND equipped
UNION ALL SELECT 'pos_terminals', count(DISTINCT terminal_id) FROM counters
UNION ALL SELECT 'pos_locations', count(DISTINCT store_id) FROM counters
