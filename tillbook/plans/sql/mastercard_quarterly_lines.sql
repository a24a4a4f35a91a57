-- The distinct classified payments behind the Mastercard return.
-- uses: mastercard_lines_by_bin
SELECT DISTINCT * EXCLUDE (merchantcountrycode, relationship, productsubtype, acquirer_bin) FROM mastercard_lines_by_bin
