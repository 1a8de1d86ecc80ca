-- Each store's weekly means under both tray values, and its waste.
-- uses: scenario_weekly_rollup, usage_records
SELECT
    store_id,
    count(*) AS weeks_compared,
    avg(projected_breads_275) AS avg_projected_breads_275,
    avg(projected_breads_300) AS avg_projected_breads_300,
    avg(difference_300_minus_275) AS avg_difference_300_minus_275,
    avg(projected_breads_275 - theoretical_usage) AS avg_projected_vs_theoretical_275,
    avg(projected_breads_300 - theoretical_usage) AS avg_projected_vs_theoretical_300,
    avg(-usage_variance) AS avg_unused_breads,
    coalesce(sum(-usage_variance_usd), 0) AS total_unused_breads_usd
FROM scenario_weekly_rollup
JOIN usage_records USING (store_id, week_no)
WHERE item = 'Sub Roll'
GROUP BY store_id
