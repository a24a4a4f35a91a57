-- The unquoted cells of every record of the CSV feeds and of the lookups, which have the feed 'lookup'.
-- uses: delivered_lines
WITH lookups AS (SELECT name, regexp_split_to_array(content, '\r?\n') AS lines FROM lookup_files),
lines AS (
    SELECT path, feed, line_no, text FROM delivered_lines WHERE path LIKE '%.csv'
    UNION ALL
    SELECT name, 'lookup', generate_subscripts(lines, 1)::INTEGER, unnest(lines) FROM lookups
)
SELECT path, feed, line_no, [
    nullif(nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), ''), 'NULL')
    FOR cell IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS c
FROM lines
WHERE line_no > 1
