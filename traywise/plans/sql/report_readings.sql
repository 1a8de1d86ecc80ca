-- The cells of usage reports, with one value that identifies their sheet.
-- uses: cell_readings
SELECT *, (store_id, file_name, sheet_idx)::VARCHAR AS sheet_key
FROM cell_readings
WHERE source = 'report'
