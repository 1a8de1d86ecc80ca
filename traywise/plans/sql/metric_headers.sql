-- The metrics of a usage report, and the header that each has there.
SELECT * FROM (VALUES
    ('actual_usage', 'Actual Usage'),
    ('theoretical_usage', 'Theoretical Usage'),
    ('adjusted_sales', 'Adjusted Sales'),
    ('usage_variance', 'Usage Variance'),
    ('usage_variance_usd', 'Usage Variance ($)'),
    ('actual_upk', 'Actual UPK'),
    ('avg_upk', 'Average UPK'),
    ('upk_variance', 'UPK Variance'),
    ('actual_cogs_pct', 'Actual COGS %'),
    ('theoretical_cogs_pct', 'Theoretical COGS %'),
    ('cogs_pct_variance', 'COGS % Variance')
) AS headers (metric_name, label)
