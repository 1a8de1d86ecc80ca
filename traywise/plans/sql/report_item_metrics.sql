-- The metrics of each tracked item on the first sheet of a report that has its line.
-- uses: item_searches, metric_columns, report_readings
WITH lines AS (
    SELECT *,
        item_row AS row_no,
        regexp_extract(
            regexp_replace(file_name, '[\pZ\x0b\x85]', ' ', 'g'),
            '(?i)week\s*(\d{1,2})\s*[, -]?\s*(\d{4})',
            ['week', 'year']
        )
            AS named
    FROM item_searches
    WHERE item_row IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, file_name, item ORDER BY sheet_idx) = 1
)
SELECT
    l.store_id, l.file_name, item, l.sheet_idx, l.row_no,
    TRY_CAST(named.week AS INT) AS week_no,
    TRY_CAST(named.year AS INT) AS report_year,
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
FROM lines l
LEFT JOIN metric_columns USING (sheet_key, header_row)
LEFT JOIN report_readings USING (sheet_key, row_no, col_no)
GROUP BY ALL
