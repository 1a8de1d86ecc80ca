-- The cells of the planning tab, with one value that identifies their sheet.
-- uses: cell_readings
SELECT *, (store_id, file_name, sheet_idx)::VARCHAR AS sheet_key
FROM cell_readings
WHERE source = 'plan' AND sheet = 'Projection Sheet'
