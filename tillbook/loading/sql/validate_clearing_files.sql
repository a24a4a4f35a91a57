-- The faulty clearing lines and the misnamed clearing files.
-- uses: clearing_lines
SELECT path, line_no, fault, length(t)::INTEGER AS line_length FROM clearing_lines WHERE fault IS NOT NULL
UNION ALL
SELECT DISTINCT path, 0, 'name', NULL::INTEGER
FROM landed_files
WHERE feed = 'clearing' AND path NOT SIMILAR TO '(.*/)?IP755120-AA[^/]*\.txt'
