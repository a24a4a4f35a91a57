-- The stretches with more than one span, by counting the spans in force on every day on which one starts or has ended.
WITH days AS (
    SELECT bid, kind, startdate AS day FROM business_history
    UNION
    SELECT bid, kind, enddate + 1 FROM business_history WHERE enddate IS NOT NULL
),
in_force AS (
    SELECT bid, kind, day, count(*) FILTER (day BETWEEN startdate AND coalesce(enddate, day)) AS span_count
    FROM days JOIN business_history USING (bid, kind)
    GROUP BY ALL
),
changes AS (FROM in_force QUALIFY span_count <> lag(span_count, 1, 0) OVER (PARTITION BY bid, kind ORDER BY day))
SELECT bid, kind, day AS valid_from, lead(day) OVER (PARTITION BY bid, kind ORDER BY day) - 1 AS valid_to, span_count
FROM changes
QUALIFY span_count > 1
