-- The lines of finished settlement reports with their tags and text. The reports are found one after the other.
-- uses: delivered_lines
WITH RECURSIVE lines AS (
    SELECT path, line_no, text
    FROM delivered_lines
    WHERE feed IN ('settlement_upload', 'settlement_mail') AND regexp_matches(text, '\S') AND text NOT LIKE '%CAUTION:%'
),
markers AS (
    SELECT
        path,
        list(line_no) FILTER (text LIKE '%REPORT ID:%') AS openings,
        list(line_no) FILTER (text LIKE '%END OF % REPORT%') AS endings
    FROM lines
    GROUP BY path
),
reports (path, first_line, last_line) AS (
    SELECT path, 0, 0 FROM markers
    UNION ALL
    SELECT path, opening, list_min([n FOR n IN endings IF n > opening])
    FROM (
        SELECT path, endings, list_min([n FOR n IN openings IF n > last_line]) AS opening
        FROM reports JOIN markers USING (path)
    )
    WHERE opening IS NOT NULL
),
placed AS (
    SELECT l.*, r.first_line, r.last_line, regexp_extract(o.text, 'REPORT ID:\s*(\S+)', 1) AS report_id
    FROM reports r
    JOIN lines o ON o.path = r.path AND o.line_no = r.first_line
    JOIN lines l ON l.path = r.path AND l.line_no BETWEEN r.first_line AND r.last_line
)
SELECT
    path, line_no, first_line AS report_line, report_id,
    length(regexp_extract(text, '^\s*'))::INTEGER AS indent,
    CASE
        WHEN text LIKE '%:%' THEN 'header'
        WHEN line_no = last_line THEN 'footer'
        WHEN regexp_matches(text, CASE report_id
            WHEN 'VSS-110' THEN 'CREDIT.*DEBIT.*TOTAL|COUNT.*AMOUNT.*AMOUNT.*AMOUNT'
            WHEN 'VSS-120' THEN
                'RATE.*COUNT.*CLEARING.*INTERCHANGE.*INTERCHANGE|TABLE.*AMOUNT.*VALUE.*VALUE|ID.*CREDITS.*DEBITS'
            WHEN 'VSS-130' THEN 'REIMBURSEMENT.*REIMBURSEMENT|COUNT.*INTERCHANGE.*FEE.*FEE|AMOUNT.*CREDITS.*DEBITS'
            WHEN 'VSS-140' THEN 'COUNT.*INTERCHANGE.*VISA CHARGES.*VISA CHARGES|AMOUNT.*CREDITS.*DEBITS'
        END) THEN 'heading'
        WHEN length(regexp_replace(text, '^\s+|\s+$', '', 'g')) <= 50 THEN 'section'
        WHEN text LIKE '%NO DATA FOR THIS REPORT%' THEN 'empty'
        ELSE 'record'
    END AS tag,
    text
FROM placed
