-- The newest upload of each period.
SELECT period, created_at, type, bid, comment, revenue, cos
FROM adjustments
WHERE period IS NOT NULL
QUALIFY created_at = max(created_at) OVER (PARTITION BY period)
