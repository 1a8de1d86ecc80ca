-- Each store's first ten weeks under both tray values.
-- uses: scenario_weekly_rollup, usage_records
SELECT
    store_id,
    row_number() OVER (
        PARTITION BY store_id ORDER BY week_no, report_year NULLS LAST, record_id
    )::INT AS line_no,
    record_id, week_no, projected_breads_275, projected_breads_300, difference_300_minus_275,
    actual_usage, theoretical_usage, usage_variance, usage_variance_usd
FROM scenario_weekly_rollup
JOIN usage_records USING (store_id, week_no)
WHERE item = 'Sub Roll'
QUALIFY line_no <= 10
