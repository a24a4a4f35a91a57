-- Control totals of the agents' daily settlement files.
-- uses: settlement_records
SELECT path, report_id, count(*) AS record_count, sum(credit_amount) AS credits, sum(debit_amount) AS debits
FROM settlement_records
WHERE readable
    AND path IN (SELECT path FROM landed_files WHERE feed = 'settlement_upload')
    AND path SIMILAR TO 'agent_a/upload/EP747_\d{8}\.txt|agent_b/upload/EP747-(EU-)?INT-\d{6}\.TXT'
GROUP BY ALL
