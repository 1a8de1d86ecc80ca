-- Mean and 90th percentile of usage per store and weekday.
-- uses: current_usage
WITH ranked AS (
    SELECT *,
        avg(bread_used_est) OVER (PARTITION BY store_id) AS store_mean,
        10 * count(*) OVER (PARTITION BY store_id, dow ORDER BY bread_used_est)
            >= 9 * count(*) OVER (PARTITION BY store_id, dow) AS covers
    FROM current_usage
    WHERE bread_used_est > 0
)
SELECT
    store_id, dow,
    count(*) AS n_days,
    avg(bread_used_est) AS mean_usage,
    mean_usage / max(store_mean) AS weekday_index,
    min(bread_used_est) FILTER (covers) AS p90_usage,
    ceil(p90_usage / 12)::BIGINT AS par_trays
FROM ranked
GROUP BY store_id, dow
