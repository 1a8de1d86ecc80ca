-- How far each week's usage, split over its days by sales, lies from the store's own daily figures.
-- uses: estimate_daily_usage, current_usage
WITH days AS (
    SELECT
        store_id,
        year(business_date)::INT AS report_year,
        ((dayofyear(business_date) + 6) // 7)::INT AS week_no,
        estimate_daily_usage.bread_used_est AS split,
        current_usage.bread_used_est AS own
    FROM estimate_daily_usage
    JOIN current_usage USING (store_id, business_date)
    WHERE split IS NOT NULL AND own IS NOT NULL
), rescaled AS (
    SELECT *, split * sum(own) OVER week / nullif(sum(split) OVER week, 0) AS levelled
    FROM days
    WINDOW week AS (PARTITION BY store_id, report_year, week_no)
)
SELECT
    store_id, report_year, week_no,
    count(*) AS n_days,
    round(sum(split), 6) AS split_usage,
    round(sum(own), 6) AS store_usage,
    round(avg(abs(split - own)), 6) AS mae,
    if(split_usage <> 0, round(avg(abs(levelled - own)), 6), NULL) AS shape_mae
FROM rescaled
GROUP BY store_id, report_year, week_no
