-- The records of all four settlement reports, and whether their numbers are readable.
-- uses: tagged_settlement_lines, settlement_report_headers, settlement_record_hierarchy
WITH printed AS (
    SELECT path, line_no, report_line, [
        trim(regexp_replace(field, '\s+', ' ', 'g'), ' ')
        FOR field IN if(
            report_id = 'VSS-110',
            [text[1:40], text[41:51], text[104:], text[52:77], text[78:103]],
            [text[1:50], text[51:66], text[67:89], text[90:110], text[111:]]
        )
    ] AS f
    FROM tagged_settlement_lines
    WHERE tag = 'record' AND report_id IN ('VSS-110', 'VSS-120', 'VSS-130', 'VSS-140')
)
SELECT
    path, line_no, h.* EXCLUDE (path, report_line), s.* EXCLUDE (path, line_no),
    f[1] AS name,
    try_cast(replace(f[2], ',', '') AS BIGINT) AS item_count,
    f[3] AS amount,
    try_cast(replace(f[4], ',', '') AS DECIMAL(18, 2)) AS credit_amount,
    try_cast(replace(f[5], ',', '') AS DECIMAL(18, 2)) AS debit_amount,
    (f[2] = '' OR item_count IS NOT NULL)
        AND (f[4] = '' OR credit_amount IS NOT NULL)
        AND (f[5] = '' OR debit_amount IS NOT NULL) AS readable
FROM printed
JOIN settlement_report_headers h USING (path, report_line)
JOIN settlement_record_hierarchy s USING (path, line_no)
