-- Breads under both tray values per store over the 40 weeks from 1 January 2025.
-- uses: daily_tray_plan
SELECT
    store_id,
    ((business_date - DATE '2025-01-01') // 7 + 1)::INT AS week_no,
    coalesce(sum(projected_breads) FILTER (tray_value = 275), 0)::BIGINT AS projected_breads_275,
    coalesce(sum(projected_breads) FILTER (tray_value = 300), 0)::BIGINT AS projected_breads_300,
    projected_breads_300 - projected_breads_275 AS difference_300_minus_275
FROM daily_tray_plan
WHERE business_date BETWEEN DATE '2025-01-01' AND DATE '2025-10-07'
GROUP BY store_id, week_no
