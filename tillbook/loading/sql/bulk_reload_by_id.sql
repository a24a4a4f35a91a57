-- Control totals of the authorisations per slice of 10,000 ids.
SELECT
    (principalid - (SELECT min(principalid) FROM authorisations)) // 10000 AS slice_no,
    count(*) AS row_count, min(principalid) AS min_id, max(principalid) AS max_id, sum(authamountgbp) AS amount_gbp
FROM authorisations
GROUP BY 1
