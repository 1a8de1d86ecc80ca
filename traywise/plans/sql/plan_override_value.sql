-- How near each store's written plans, and the plans of the 275 rule, come to its daily usage.
-- uses: current_sales, current_usage, daily_tray_plan
WITH days AS (
    SELECT
        store_id,
        12 * bread_total_projection <> projected_breads AS overridden,
        abs(12 * bread_total_projection - bread_used_est) AS by_hand,
        abs(projected_breads - bread_used_est) AS by_rule
    FROM daily_tray_plan
    JOIN current_sales USING (store_id, business_date)
    JOIN current_usage USING (store_id, business_date)
    WHERE tray_value = 275
)
SELECT
    store_id,
    count(*) AS n_days,
    count(*) FILTER (overridden) AS override_days,
    count(*) FILTER (by_hand < by_rule) AS better_days,
    count(*) FILTER (by_hand > by_rule) AS worse_days,
    avg(by_hand) AS written_miss,
    avg(by_rule) AS rule_miss,
    sum(by_rule) - sum(by_hand) AS breads_saved
FROM days
WHERE by_hand + by_rule IS NOT NULL
GROUP BY store_id
