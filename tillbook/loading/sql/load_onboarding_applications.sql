-- The good lines of the onboarding extracts.
-- uses: sheet_rows
SELECT
    path, line_no,
    rtrim(c[1], ' ') AS application_id, rtrim(c[2], ' ') AS business_name, rtrim(c[3], ' ') AS channel,
    try_cast(c[4] AS INTEGER) AS score, try_cast(c[5] AS INTEGER) AS average_delivery_days,
    try_cast(c[6] AS TIMESTAMP) AS quotation, try_cast(c[7] AS TIMESTAMP) AS initiated,
    try_cast(c[8] AS TIMESTAMP) AS awaiting_documents, try_cast(c[9] AS TIMESTAMP) AS awaiting_signature,
    try_cast(c[10] AS TIMESTAMP) AS underwriting, try_cast(c[11] AS TIMESTAMP) AS additional_information,
    try_cast(c[12] AS TIMESTAMP) AS underwriting_documents, try_cast(c[13] AS TIMESTAMP) AS closed
FROM sheet_rows
WHERE feed = 'onboarding' AND fault IS NULL
