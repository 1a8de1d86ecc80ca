-- Trays missing at 11 against the morning plan, per store and weekday.
-- uses: current_sales
WITH mornings AS (
    SELECT *, greatest(bread_am_projection - bread_in_process_by_11, 0) AS shortfall
    FROM current_sales
    WHERE bread_am_projection >= 0 AND bread_in_process_by_11 >= 0
)
SELECT
    store_id,
    (isodow(business_date) - 1)::INT AS dow,
    count(*) AS n_days,
    count(*) FILTER (shortfall > 0) AS short_days,
    12 * sum(shortfall) AS short_breads,
    1 - sum(shortfall) / nullif(sum(bread_am_projection), 0) AS ready_share
FROM mornings
GROUP BY store_id, dow
