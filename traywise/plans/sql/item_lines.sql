-- The rows of usage reports that name an item under the nearest header above them.
-- uses: report_readings, report_headers
SELECT c.sheet_key, store_id, file_name, sheet_idx, row_no, header_row, label AS item
FROM report_readings c
ASOF JOIN report_headers h ON h.sheet_key = c.sheet_key AND c.row_no >= h.header_row
WHERE row_no > header_row AND col_no = key_col AND lower(label) NOT IN ('', 'total')
