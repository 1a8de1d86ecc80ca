-- The texts in metric cells that are no number.
-- uses: item_lines, metric_columns, report_readings
SELECT
    metric_name AS metric, label AS raw_text, count(*) AS n_cells,
    count(DISTINCT c.store_id) AS n_stores
FROM item_lines
JOIN metric_columns USING (sheet_key, header_row)
JOIN report_readings c USING (sheet_key, row_no, col_no)
WHERE label IS NOT NULL AND c.metric IS NULL
GROUP BY metric_name, label
