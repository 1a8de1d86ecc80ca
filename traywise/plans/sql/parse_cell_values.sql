-- Every cell as a label, an amount, a metric and a date.
-- uses: cell_readings
SELECT source, store_id, file_name, sheet_idx, row_no, col_no, label, amount, metric, cell_date
FROM cell_readings
