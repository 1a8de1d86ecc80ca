-- Each store's first ten compared weeks.
-- uses: projection_efficiency
SELECT
    store_id,
    row_number() OVER (
        PARTITION BY store_id ORDER BY week_no, report_year NULLS LAST, record_id
    )::INT AS line_no,
    record_id, week_no, projected_total, projected_breads, actual_usage, theoretical_usage,
    projected_vs_actual_usage, projected_vs_theoretical_usage, usage_variance, usage_variance_usd,
    unused_breads_from_usage_variance, unused_breads_usd, actual_per_projected_unit,
    theoretical_per_projected_unit
FROM projection_efficiency
QUALIFY line_no <= 10
