-- The projected days of the periods that have 14 usable shifts and a counted bread usage.
-- uses: current_projections, bread_reports
SELECT store_id, report_year, week_no, am, pm, actual_usage
FROM current_projections
JOIN bread_reports USING (store_id, report_year, week_no)
WHERE am >= 0 AND pm >= 0 AND actual_usage IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY store_id, report_year, week_no) = 7
