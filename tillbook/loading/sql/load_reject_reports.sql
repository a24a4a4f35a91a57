-- The headers of each rejected clearing message.
-- uses: reject_lines
WITH split AS (
    SELECT *, regexp_split_to_array(regexp_replace(stripped, ':\s+', ': ', 'g'), '  +') AS pieces
    FROM reject_lines
    WHERE line_no < header_end
),
pairs AS (
    SELECT *, regexp_extract(piece, '^(.+?): (.+)$', 1) AS label, regexp_extract(piece, '^(.+?): (.+)$', 2) AS value
    FROM (SELECT *, [line_no, generate_subscripts(pieces, 1)] AS place, unnest(pieces) AS piece FROM split)
)
SELECT
    path, report_line,
    try_strptime(arg_max(value, place) FILTER (label = 'RUN DATE'), '%Y/%m/%d')::DATE AS run_date,
    try_cast(arg_max(value, place) FILTER (label = 'PAGE') AS INTEGER) AS page,
    arg_max(value, place) FILTER (label = 'FILE ID') AS file_id,
    arg_max(value, place) FILTER (label = 'PROCESSING MODE') AS processing_mode,
    arg_max(value, place) FILTER (label = 'SOURCE MESSAGE #') AS message_number,
    try_cast(replace(arg_max(value, place) FILTER (label = 'SOURCE AMOUNT'), ',', '') AS DECIMAL(18, 2))
        AS source_amount,
    arg_max(value, place) FILTER (label = 'MTI-FUNCTION CODE') AS function_code,
    arg_max(value, place) FILTER (label = 'SOURCE CURRENCY') AS source_currency
FROM pairs
GROUP BY path, report_line
