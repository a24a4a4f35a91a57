-- The counts of the Visa acceptance return, without the captions.
WITH fitted AS (
    SELECT merchant_id, store_id, merchant_type, unnest(terminals, recursive := true)
    FROM stores JOIN merchants USING (merchant_id)
    WHERE status = 2
),
ours AS (SELECT *, acquirer_id = 17 AS is_south FROM fitted WHERE acquirer_id IN (9, 10, 17)),
retail AS (FROM ours WHERE terminal_status = 1 AND merchant_type = 6),
counts (metrics, is_south, n) AS (
    SELECT [1], is_south, count(DISTINCT merchant_id) FROM retail GROUP BY is_south, acquirer_id
    UNION SELECT [2], is_south, count(DISTINCT store_id) FROM retail GROUP BY is_south, acquirer_id
    UNION SELECT [3, 4], is_south, count(DISTINCT terminal_id) FROM retail GROUP BY is_south
    UNION SELECT [5, 6, 7, 8], is_south, count(DISTINCT terminal_id)
        FROM retail WHERE trans_class_id = -2 GROUP BY is_south
    UNION SELECT [9], is_south, count(DISTINCT merchant_id) FROM ours WHERE merchant_type = 15 GROUP BY is_south
    UNION SELECT [10], is_south, count(DISTINCT store_id) FROM ours WHERE merchant_type = 15 GROUP BY is_south
)
SELECT metric_no, (sum(n) FILTER (NOT is_south))::BIGINT AS north, (sum(n) FILTER (is_south))::BIGINT AS south
FROM (SELECT unnest(metrics) AS metric_no, is_south, n FROM counts)
GROUP BY metric_no
