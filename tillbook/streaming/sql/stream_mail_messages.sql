-- Every scheme mail once.
SELECT DISTINCT
    path AS message_id, feed AS folder, received_at, subject, sender,
    length(replace(content, chr(13) || chr(10), chr(10))) AS body_chars
FROM landed_files
WHERE feed IN ('settlement_mail', 'reject_mail')
