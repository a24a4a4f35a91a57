-- The postings that Mastercard should have cleared.
-- uses: settled_postings
SELECT * FROM settled_postings WHERE scheme ILIKE 'mastercard' AND kind IN ('sale', 'sale with cashback', 'refund')
