-- Planned trays and sales per store over the 40 weeks from 1 January 2025.
-- uses: current_sales
SELECT
    store_id, week_no,
    count(*) AS n_days,
    sum(coalesce(bread_am_projection, 0)) AS projected_am,
    sum(coalesce(bread_pm_projection, 0)) AS projected_pm,
    sum(coalesce(bread_total_projection, 0)) AS projected_total,
    sum(coalesce(total_sales, 0)) AS total_sales,
    12 * projected_total AS projected_breads
FROM current_sales
WHERE report_year = 2025 AND week_no <= 40
GROUP BY store_id, week_no
