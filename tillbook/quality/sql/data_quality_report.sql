-- The failures and the verdict of each suite.
-- uses: check_source_keys, check_lookup_keys, check_clearing_values, check_revenue_report, check_postings_freshness
WITH suites (suite, failures) AS (
    SELECT 'check_source_keys', count(*) FROM check_source_keys
    UNION ALL SELECT 'check_lookup_keys', sum(null_rows + repeated_keys)::BIGINT FROM check_lookup_keys
    UNION ALL SELECT 'check_clearing_values', count(*) FROM check_clearing_values
    UNION ALL SELECT 'check_revenue_report', sum(failing_rows)::BIGINT FROM check_revenue_report
    UNION ALL SELECT 'check_postings_freshness', count(*) FROM check_postings_freshness WHERE is_missing
)
SELECT *, if(failures = 0, 'PASS', 'ERROR') AS status, max(failures) OVER () = 0 AS all_passed FROM suites
