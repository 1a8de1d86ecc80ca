-- The newest daily usage record per store and date, with non-finite numbers as nulls.
SELECT
    record_id, store_id, business_date,
    (isodow(business_date) - 1)::INT AS dow,
    if(isfinite(total_sales), total_sales, NULL) AS total_sales,
    if(isfinite(bread_used_est), bread_used_est, NULL) AS bread_used_est
FROM daily_usage
QUALIFY row_number() OVER (
    PARTITION BY store_id, business_date ORDER BY reported_at DESC, record_id DESC
) = 1
