-- The hand-kept and the snapshot spans of both manager roles, numbered and closed.
-- uses: manager_history
WITH spans (kind, bid, manager, valid_from, given_end) AS (
    SELECT kind, bid, holder, startdate, enddate FROM business_history
    UNION
    SELECT 'manager', bid, partner_manager_name, valid_from, valid_to FROM manager_history
    UNION
    SELECT 'secondary', bid, partner_manager_name_secondary, valid_from, valid_to FROM manager_history
)
SELECT
    kind, bid, (row_number() OVER w)::INTEGER AS sequence, manager, valid_from,
    coalesce(given_end, lead(valid_from) OVER w - 1) AS valid_to
FROM spans
WINDOW w AS (PARTITION BY kind, bid ORDER BY valid_from, given_end NULLS LAST, manager NULLS LAST)
