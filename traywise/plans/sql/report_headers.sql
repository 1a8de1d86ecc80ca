-- The header rows of usage reports, and the column in which each has its items.
-- uses: report_readings
SELECT sheet_key, row_no AS header_row, min(col_no) AS key_col
FROM report_readings
WHERE lower(label) = 'item'
GROUP BY sheet_key, row_no
