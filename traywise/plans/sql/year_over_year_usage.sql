-- Each report beside that of the same week a year earlier.
-- uses: current_reports
SELECT
    r.store_id, r.item, r.report_year, r.week_no, r.actual_usage,
    p.actual_usage AS prior_actual_usage,
    (r.actual_usage - p.actual_usage) / nullif(p.actual_usage, 0) AS usage_change,
    -r.usage_variance_usd AS unused_usd,
    -p.usage_variance_usd AS prior_unused_usd,
    r.usage_variance_usd / nullif(r.usage_variance, 0) AS unit_cost,
    p.usage_variance_usd / nullif(p.usage_variance, 0) AS prior_unit_cost
FROM current_reports r
JOIN current_reports p USING (store_id, item, week_no)
WHERE p.report_year = r.report_year - 1
