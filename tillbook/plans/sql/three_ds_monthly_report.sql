-- Last month's 3-D Secure attempts, without the month's last day.
SELECT
    strftime(starttime, '%Y') AS year, strftime(starttime, '%m') AS month, merchant_id, store_id, transactionid,
    transactiontype, auth_code, auth_message, protocolversion, count(transactionid) AS auth_count
FROM authorisations
WHERE protocolversion IS NOT NULL AND starttime >= DATE '2024-04-01' AND starttime < DATE '2024-04-30'
GROUP BY ALL
