-- The readable records of the settlement summaries.
-- uses: settlement_records
SELECT * EXCLUDE (report_id, clearing_currency, amount, readable), amount AS total_amount
FROM settlement_records
WHERE readable AND report_id = 'VSS-110'
