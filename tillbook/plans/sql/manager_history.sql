-- One span per business and change of either manager.
WITH days AS (
    SELECT DISTINCT ON (bid, valid_from)
        bid, loaded_at::DATE AS valid_from, partner_manager_name, partner_manager_name_secondary
    FROM manager_snapshots
    WHERE bid IS NOT NULL
    ORDER BY bid, valid_from, loaded_at DESC, id DESC
),
changes AS (
    SELECT d.*
    FROM days d ASOF LEFT JOIN days earlier ON d.bid = earlier.bid AND d.valid_from > earlier.valid_from
    WHERE (
        d.partner_manager_name = earlier.partner_manager_name
        AND d.partner_manager_name_secondary = earlier.partner_manager_name_secondary
    ) IS NOT TRUE
)
SELECT
    bid, (row_number() OVER w)::INTEGER AS sequence, partner_manager_name, partner_manager_name_secondary,
    valid_from, lead(valid_from) OVER w - 1 AS valid_to
FROM changes
WINDOW w AS (PARTITION BY bid ORDER BY valid_from)
