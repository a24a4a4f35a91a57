-- Sales and disputes by business, scheme and month, with the length of the run over one percent.
-- uses: current_postings
WITH months AS (
    SELECT
        businessid, lower(scheme) AS scheme, date_trunc('month', postingtime)::DATE AS period_start,
        count(*) FILTER (kind LIKE 'sale%') AS sale_count,
        coalesce(sum(transactionamountgbp) FILTER (kind LIKE 'sale%'), 0) AS turnover,
        count(*) FILTER (kind NOT LIKE 'sale%') AS dispute_count,
        coalesce(sum(transactionamountgbp) FILTER (kind NOT LIKE 'sale%'), 0) AS disputed_amount
    FROM current_postings
    WHERE kind IN ('chargeback', 'dispute') OR is_settled AND kind IN ('sale', 'sale with cashback')
    GROUP BY ALL
),
breaches AS (
    SELECT *, 100 * dispute_count > sale_count AS is_over,
        lag(if(100 * dispute_count > sale_count, period_start, NULL))
            OVER (PARTITION BY businessid, scheme ORDER BY period_start) = period_start - INTERVAL 1 MONTH AS goes_on
    FROM months
)
SELECT
    * EXCLUDE (is_over, goes_on), dispute_count / nullif(sale_count, 0) AS dispute_ratio,
    if(is_over, 1 + date_diff('month', max(if(goes_on, NULL, period_start)) OVER earlier, period_start), 0)::INTEGER
        AS months_over_limit
FROM breaches
WINDOW earlier AS (PARTITION BY businessid, scheme ORDER BY period_start)
