-- Surplus and shortage of every policy for every store, ranked.
-- uses: complete_week_days
WITH gaps AS (
    SELECT
        store_id, policy_id,
        12 * sum(ceil(am / tray_value * am_cover) + ceil(pm / tray_value * pm_cover)) - actual_usage
            AS gap
    FROM complete_week_days
    JOIN tray_policies ON tray_value > 0 AND isfinite(tray_value)
    GROUP BY store_id, policy_id, report_year, week_no, actual_usage
)
SELECT
    store_id, policy_id,
    count(*) AS n_weeks,
    count(*) FILTER (gap < 0) AS short_weeks,
    sum(greatest(gap, 0)) AS surplus_breads,
    sum(greatest(-gap, 0)) AS short_breads,
    row_number() OVER (PARTITION BY store_id ORDER BY round(sum(abs(gap)), 6), policy_id)::INT
        AS policy_rank
FROM gaps
GROUP BY store_id, policy_id
