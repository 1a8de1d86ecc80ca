-- Each store's means over its compared weeks.
-- uses: projection_efficiency
SELECT
    store_id,
    count(*) AS weeks_compared,
    avg(projected_breads) AS avg_projected_breads,
    avg(actual_usage) AS avg_actual_usage,
    avg(unused_breads_from_usage_variance) AS avg_unused_breads,
    avg(unused_breads_usd) AS avg_unused_breads_usd,
    avg(projected_vs_actual_usage) AS avg_projected_vs_actual_usage,
    avg(projected_vs_theoretical_usage) AS avg_projected_vs_theoretical_usage,
    avg(actual_per_projected_unit) AS avg_actual_per_projected_unit,
    avg(theoretical_per_projected_unit) AS avg_theoretical_per_projected_unit
FROM projection_efficiency
GROUP BY store_id
