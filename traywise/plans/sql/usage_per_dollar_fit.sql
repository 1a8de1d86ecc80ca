-- Each store's least-squares line of usage on sales.
-- uses: current_usage
WITH points AS (
    SELECT store_id, total_sales AS x, bread_used_est AS y FROM current_usage
    WHERE x > 0 AND y IS NOT NULL
)
SELECT
    store_id,
    count(*) AS n_days,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared,
    if(sum(y) > 0, 12 * sum(x) / sum(y), NULL) AS implied_tray_value
FROM points
GROUP BY store_id
