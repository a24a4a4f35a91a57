-- The printed fields of each rejected clearing message.
-- uses: reject_lines, load_reject_reports
SELECT
    path, line_no, report_line, file_id, message_number,
    pieces[1] AS detail_key,
    if(len(pieces) = 2, pieces[2], '') AS detail_value
FROM (SELECT *, regexp_split_to_array(stripped, '  +') AS pieces FROM reject_lines WHERE line_no > details_line)
JOIN load_reject_reports USING (path, report_line)
