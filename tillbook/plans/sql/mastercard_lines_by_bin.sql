-- The distinct classified payments behind the Mastercard return, told apart by BIN and relationship too.
-- uses: mastercard_lines_in_full
SELECT DISTINCT * EXCLUDE (is_maestro) FROM mastercard_lines_in_full
