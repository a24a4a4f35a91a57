-- The direct British merchants that have traded.
-- uses: direct_postings, latest_bank_details
WITH addressed AS (
    SELECT *, [
        trim(field, ' ')
        FOR field IN [address_line1, address_line2, address_line3, address_line4, city, country_code, zip]
    ] AS fields
    FROM merchants
)
SELECT
    merchant_id, created_on, merchant_name AS company_name, legal_entity_id AS company_type,
    merchant_reg_number AS registration_number,
    if(list_count(fields) = 7, regexp_replace(array_to_string(fields, ','), ',,+', ',', 'g'), NULL) AS company_address,
    fields[1] AS street,
    if(list_count(fields[2:4]) = 3, rtrim(regexp_replace(array_to_string(fields[2:4], ','), ',,+', ',', 'g'), ','),
        NULL)
        AS locality,
    city, country_code, zip, bank_sort_code, bank_account_number
FROM (SELECT DISTINCT businessid AS merchant_id, firsttransactiondate AS created_on FROM direct_postings)
LEFT JOIN addressed USING (merchant_id)
LEFT JOIN latest_bank_details USING (merchant_id)
