-- The policy that reproduces most of each store's written plans.
-- uses: current_sales, current_projections
WITH extras AS (
    SELECT
        store_id, policy_id,
        bread_am_projection - ceil(am / tray_value * am_cover) AS am_extra,
        bread_pm_projection - ceil(pm / tray_value * pm_cover) AS pm_extra
    FROM current_sales
    JOIN current_projections USING (store_id, business_date)
    JOIN tray_policies ON tray_value > 0 AND isfinite(tray_value)
    WHERE bread_am_projection + bread_pm_projection + am + pm IS NOT NULL
)
SELECT
    store_id, policy_id,
    count(*) AS n_days,
    count(*) FILTER (am_extra = 0 AND pm_extra = 0) AS matched_days,
    sum(am_extra + pm_extra) AS extra_trays
FROM extras
GROUP BY store_id, policy_id
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY matched_days DESC, policy_id) = 1
