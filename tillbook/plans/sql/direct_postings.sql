-- The settled trade of directly contracted British merchants.
-- uses: settled_postings
SELECT *
FROM settled_postings
WHERE relationship ILIKE 'direct' AND merchantcountrycode ILIKE 'gb'
    AND kind IN ('sale', 'sale with cashback', 'refund', 'representment')
