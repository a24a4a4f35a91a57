-- The readable records of the value, fee and charge reports.
-- uses: settlement_records
SELECT * EXCLUDE (readable) FROM settlement_records WHERE readable AND report_id <> 'VSS-110'
