-- Plans and bread reports per period, whichever of the two exist.
-- uses: current_sales, bread_reports
SELECT
    store_id, report_year, week_no,
    count(business_date) AS n_days,
    count(bread_total_projection) AS planned_days,
    12 * sum(bread_total_projection) AS projected_breads,
    actual_usage, theoretical_usage,
    projected_breads - actual_usage AS gap_vs_actual,
    projected_breads - theoretical_usage AS gap_vs_theoretical,
    CASE
        WHEN count(r.store_id) = 0 THEN 'no_report'
        WHEN planned_days = 0 THEN 'no_plan'
        WHEN planned_days < 7 THEN 'partial'
        ELSE 'complete'
    END AS status
FROM current_sales
FULL JOIN bread_reports r USING (store_id, report_year, week_no)
GROUP BY store_id, report_year, week_no, actual_usage, theoretical_usage
