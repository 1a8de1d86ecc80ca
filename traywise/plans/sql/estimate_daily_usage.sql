-- Each week's bread usage shared out over its days by sales.
-- uses: current_sales, bread_reports
SELECT
    store_id, business_date, total_sales,
    CASE
        WHEN round(sum(total_sales) OVER week, 2) <> 0
        THEN actual_usage * total_sales / sum(total_sales) OVER week
    END AS bread_used_est
FROM current_sales
JOIN bread_reports USING (store_id, report_year, week_no)
WINDOW week AS (PARTITION BY store_id, report_year, week_no)
