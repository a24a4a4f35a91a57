-- The last value of each header of each settlement report.
-- uses: tagged_settlement_lines
WITH split AS (
    SELECT *, regexp_split_to_array(
        regexp_replace(regexp_replace(text, '^\s+|\s+$', '', 'g'), ':\s+', ':', 'g'), '\s\s+'
    ) AS pieces
    FROM tagged_settlement_lines
    WHERE tag = 'header'
),
pairs AS (
    SELECT
        *,
        replace(lower(split_part(piece, ':', 1)), ' ', '_') AS label,
        regexp_extract(piece, ':(.*)', 1) AS value
    FROM (SELECT *, [line_no, generate_subscripts(pieces, 1)] AS place, unnest(pieces) AS piece FROM split)
    WHERE piece LIKE '%:%'
),
printed AS (
    SELECT
        path, report_line, report_id,
        arg_max(value, place) FILTER (label = 'reporting_for') AS reporting_for,
        arg_max(value, place) FILTER (label = 'rollup_to') AS rollup_to,
        arg_max(value, place) FILTER (label = 'funds_xfer_entity') AS funds_xfer_entity,
        arg_max(value, place) FILTER (label = 'settlement_currency') AS settlement_currency,
        arg_max(value, place) FILTER (label = 'clearing_currency') AS clearing_currency,
        arg_max(value, place) FILTER (label = 'proc_date') AS proc_date,
        arg_max(value, place) FILTER (label = 'report_date') AS report_date
    FROM pairs
    GROUP BY ALL
)
SELECT * REPLACE (
    try_strptime(proc_date[1:5] || '20' || proc_date[6:], '%d%b%Y')::DATE AS proc_date,
    try_strptime(report_date[1:5] || '20' || report_date[6:], '%d%b%Y')::DATE AS report_date
)
FROM printed
