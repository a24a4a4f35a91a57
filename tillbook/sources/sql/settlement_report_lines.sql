-- The tag of every line of a finished settlement report.
-- uses: tagged_settlement_lines
SELECT * EXCLUDE (text) FROM tagged_settlement_lines
