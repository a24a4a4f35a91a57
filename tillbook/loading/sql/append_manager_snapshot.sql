-- The earlier manager snapshots, and today's.
SELECT loaded_at, filename, bid, merchant_name, partner_manager_name, partner_manager_name_secondary
FROM manager_snapshots
UNION ALL
SELECT
    TIMESTAMP '2024-05-20 01:00:00', '20240520T010000.csv',
    merchant_id, merchant_name, partner_manager_name, partner_manager_name_secondary
FROM merchants
