-- The leftmost column of each metric label in each row of a usage report.
-- uses: report_readings, metric_headers
SELECT sheet_key, row_no AS header_row, metric_name, min(col_no) AS col_no
FROM report_readings
JOIN metric_headers USING (label)
GROUP BY sheet_key, row_no, metric_name
