-- Every line of every landed file, each file once.
WITH files AS (
    SELECT path, feed, regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
    FROM (SELECT DISTINCT path, feed, content FROM landed_files WHERE content <> '')
)
SELECT path, feed, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS text
FROM files
