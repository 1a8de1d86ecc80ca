-- Every bread usage record against the plan for its week number.
-- uses: weekly_rollup, usage_records
SELECT
    u.* EXCLUDE (item, reported_at),
    projected_am, projected_pm, projected_total, total_sales, projected_breads,
    projected_breads - actual_usage AS projected_vs_actual_usage,
    projected_breads - theoretical_usage AS projected_vs_theoretical_usage,
    projected_vs_actual_usage * usage_variance_usd / nullif(usage_variance, 0)
        AS projected_vs_actual_usage_usd,
    -usage_variance AS unused_breads_from_usage_variance,
    -usage_variance_usd AS unused_breads_usd,
    projected_breads - theoretical_usage AS projected_unused_breads_vs_theoretical,
    projected_breads - theoretical_usage + usage_variance AS projected_unused_gap,
    actual_usage / nullif(projected_total, 0) AS actual_per_projected_unit,
    theoretical_usage / nullif(projected_total, 0) AS theoretical_per_projected_unit,
    usage_variance / nullif(projected_total, 0) AS usage_variance_per_projected_unit,
    projected_total * avg(theoretical_per_projected_unit) OVER (PARTITION BY u.store_id)
        AS projected_as_theoretical_usage,
    projected_as_theoretical_usage - theoretical_usage AS projected_vs_theoretical_error,
    projected_as_theoretical_usage - actual_usage AS projected_vs_actual_error
FROM usage_records u
JOIN weekly_rollup USING (store_id, week_no)
WHERE item = 'Sub Roll'
