-- The lines of the reject mails' message pages, with the lines at which their header ends and their details start.
-- uses: delivered_lines
WITH lines AS (SELECT path, line_no, text
    FROM delivered_lines WHERE feed = 'reject_mail' AND regexp_matches(text, '\S')),
starts AS (
    SELECT path, line_no FROM lines WHERE text LIKE '1IP857010-AA%'
    UNION
    SELECT path, min(line_no) FROM lines GROUP BY path
),
pages AS (
    SELECT path, line_no AS report_line, lead(line_no) OVER w AS next_page
    FROM starts
    WINDOW w AS (PARTITION BY path ORDER BY line_no)
    QUALIFY row_number() OVER w > 2
)
SELECT
    l.*, report_line,
    regexp_replace(text, '^\s+|\s+$', '', 'g') AS stripped,
    min(if(regexp_matches(text, '^ (ERROR|CODE|MESSAGE DETAILS)'), line_no, next_page)) OVER page AS header_end,
    min(if(text LIKE ' MESSAGE DETAILS%', line_no, next_page)) OVER page AS details_line
FROM pages p JOIN lines l ON l.path = p.path AND l.line_no >= report_line AND l.line_no < next_page
WINDOW page AS (PARTITION BY l.path, report_line)
