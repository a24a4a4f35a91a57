-- The disputes that aren't about fraud, once per listing of their condition.
-- uses: judged_disputes, lookup_rows
SELECT judged_disputes.*
FROM judged_disputes
JOIN lookup_rows ON c[1] = dispute_reason AND c[2] = dispute_condition
WHERE NOT is_fraud AND name = 'reason_sub_codes' AND try_cast(c[3] AS INTEGER) = 45
