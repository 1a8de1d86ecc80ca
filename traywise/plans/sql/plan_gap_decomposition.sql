-- The gap of each fully recorded week, split into rule, projection and waste.
-- uses: current_sales, current_projections, bread_reports
WITH weeks AS (
    SELECT
        store_id, report_year, week_no,
        sum(total_sales) AS sales,
        sum(am + pm) AS projected,
        12 * sum(bread_total_projection) AS breads
    FROM current_sales
    JOIN current_projections USING (store_id, business_date, report_year, week_no)
    GROUP BY store_id, report_year, week_no
    HAVING count(total_sales + bread_total_projection + am + pm) = 7
)
SELECT
    store_id, report_year, week_no,
    breads - actual_usage AS total_gap,
    breads - theoretical_usage / sales * projected AS rule_effect,
    theoretical_usage / sales * (projected - sales) AS projection_effect,
    theoretical_usage - actual_usage AS waste_effect
FROM weeks
JOIN bread_reports USING (store_id, report_year, week_no)
WHERE sales > 0 AND waste_effect IS NOT NULL
