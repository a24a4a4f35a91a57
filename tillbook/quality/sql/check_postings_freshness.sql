-- The postings of each of the last seven days.
SELECT posting_date, count(postingtime) AS row_count, count(postingtime) = 0 AS is_missing
FROM (SELECT DATE '2024-05-13' + n::INTEGER AS posting_date FROM range(7) AS days (n))
LEFT JOIN postings ON postingtime::DATE = posting_date
GROUP BY posting_date
