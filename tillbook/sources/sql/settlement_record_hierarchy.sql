-- The section titles above each settlement record, found by climbing from parent to parent.
-- uses: tagged_settlement_lines
WITH RECURSIVE parents AS (
    SELECT
        l.path, l.line_no, l.tag,
        max(s.line_no) AS parent,
        trim(regexp_replace(arg_max(s.text, s.line_no), '\s+', ' ', 'g'), ' ') AS parent_title
    FROM tagged_settlement_lines l
    LEFT JOIN (SELECT * FROM tagged_settlement_lines WHERE tag = 'section') s
        ON s.path = l.path AND s.report_line = l.report_line AND s.line_no < l.line_no AND s.indent < l.indent
    GROUP BY ALL
),
climb (path, line_no, reached, titles) AS (
    SELECT path, line_no, line_no, []::VARCHAR[] FROM parents WHERE tag = 'record'
    UNION ALL
    SELECT c.path, c.line_no, p.parent, list_prepend(p.parent_title, c.titles)
    FROM climb c JOIN parents p ON p.path = c.path AND p.line_no = c.reached
    WHERE p.parent IS NOT NULL
)
SELECT
    path, line_no,
    t[1] AS hierarchy_1, t[2] AS hierarchy_2, t[3] AS hierarchy_3, t[4] AS hierarchy_4, t[5] AS hierarchy_5,
    t[6] AS hierarchy_6, t[7] AS hierarchy_7, t[8] AS hierarchy_8, t[9] AS hierarchy_9, t[10] AS hierarchy_10
FROM (SELECT path, line_no, list_resize(arg_min(titles, reached), 10, '') AS t FROM climb GROUP BY ALL)
