-- The records of the CSV feeds that are set aside.
-- uses: sheet_rows
SELECT feed, path, line_no, fault FROM sheet_rows WHERE fault IS NOT NULL
