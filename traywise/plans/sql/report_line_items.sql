-- Every item line with its metrics.
-- uses: item_lines, metric_columns, report_readings
SELECT
    l.store_id, l.file_name, l.sheet_idx, l.row_no, l.header_row, item,
    max(metric) FILTER (metric_name = 'actual_usage') AS actual_usage,
    max(metric) FILTER (metric_name = 'theoretical_usage') AS theoretical_usage,
    max(metric) FILTER (metric_name = 'adjusted_sales') AS adjusted_sales,
    max(metric) FILTER (metric_name = 'usage_variance') AS usage_variance,
    max(metric) FILTER (metric_name = 'usage_variance_usd') AS usage_variance_usd,
    max(metric) FILTER (metric_name = 'actual_upk') AS actual_upk,
    max(metric) FILTER (metric_name = 'avg_upk') AS avg_upk,
    max(metric) FILTER (metric_name = 'upk_variance') AS upk_variance,
    max(metric) FILTER (metric_name = 'actual_cogs_pct') AS actual_cogs_pct,
    max(metric) FILTER (metric_name = 'theoretical_cogs_pct') AS theoretical_cogs_pct,
    max(metric) FILTER (metric_name = 'cogs_pct_variance') AS cogs_pct_variance
FROM item_lines l
LEFT JOIN metric_columns USING (sheet_key, header_row)
LEFT JOIN report_readings USING (sheet_key, row_no, col_no)
GROUP BY ALL
