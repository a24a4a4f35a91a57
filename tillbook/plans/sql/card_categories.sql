-- The pricing category of each payment's card.
-- uses: lookup_rows
SELECT
    principalid,
    if(scheme = 'AM', 'AMEX', if(scheme IN ('VI', 'MC') AND afs = 'C' AND productid IS NULL, 'CONCRED', c[5]))
        AS card_category
FROM authorisations
LEFT JOIN (FROM lookup_rows WHERE name = 'product_cards')
    ON c[1] = scheme AND c[2] = afs AND replace(c[3], '^', '') = productid
    AND c[4] IS NOT DISTINCT FROM nullif(productsubtype, '')
