-- The errors of each rejected clearing message, with their descriptions rejoined.
-- uses: reject_lines, load_reject_reports
WITH block AS (
    SELECT *, regexp_split_to_array(stripped, '  +') AS pieces
    FROM reject_lines
    WHERE line_no > header_end AND line_no < details_line AND NOT regexp_matches(text, '^ (ERROR|CODE)')
),
errors AS (
    SELECT *, coalesce(lead(line_no) OVER (PARTITION BY path, report_line ORDER BY line_no), details_line) AS next_error
    FROM block
    WHERE len(pieces) = 4
)
SELECT
    path, line_no, report_line, file_id, message_number,
    pieces[1] AS error_code,
    concat_ws(' ', pieces[2], (
        SELECT string_agg(b.stripped, ' ' ORDER BY b.line_no)
        FROM block b
        WHERE b.path = e.path AND b.line_no > e.line_no AND b.line_no < e.next_error
    )) AS description,
    pieces[4] AS element_id
FROM errors e JOIN load_reject_reports USING (path, report_line)
