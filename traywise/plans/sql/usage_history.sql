-- Each current usage day with the figures of the rows before it.
-- uses: current_usage
SELECT
    store_id, business_date, total_sales, dow,
    lag(bread_used_est) OVER week AS lag_1,
    if(count(bread_used_est) OVER week = 7, avg(bread_used_est) OVER week, NULL) AS roll7,
    if(count(total_sales) OVER week = 7, avg(total_sales) OVER week, NULL) AS sales_roll7,
    bread_used_est
FROM current_usage
WINDOW week AS (PARTITION BY store_id ORDER BY business_date ROWS 6 PRECEDING)
