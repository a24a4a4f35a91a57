-- The typed, masked clearing records.
-- uses: clearing_lines
SELECT
    path, line_no,
    t[2:12] AS distribution_ica,
    t[17:22] || repeat('*', 10) AS masked_pan,
    try_cast(t[36:41] AS INTEGER) AS processing_code,
    try_cast(t[42:53] AS BIGINT) AS amount,
    try_strptime('20' || t[74:85], '%Y%m%d%H%M%S') AS local_time,
    try_cast(t[98:100] AS INTEGER) AS function_code,
    t[105:108] AS mcc,
    t[121:143] AS arn,
    trim(t[153:160], ' ') AS terminal_id,
    trim(t[176:258], ' ') AS acceptor_name,
    t[272:274] AS acceptor_country,
    t[275:277] AS clearing_product,
    try_cast(t[315:316] AS INTEGER) AS fee_code,
    try_cast(t[319:321] AS INTEGER) AS currency_code,
    try_cast(t[322:333] AS BIGINT) AS fee,
    try_cast(t[353:354] AS INTEGER) AS extended_indicator,
    try_cast(t[358:375] AS BIGINT) AS extended_fee,
    t[414:415] AS rate_designator,
    try_strptime('20' || t[416:421], '%Y%m%d')::DATE AS business_date,
    try_strptime('20' || t[493:498], '%Y%m%d')::DATE AS settlement_date,
    try_cast(t[501:503] AS INTEGER) AS transaction_currency_code,
    t[527:541] AS trace_id
FROM clearing_lines
WHERE fault IS NULL
