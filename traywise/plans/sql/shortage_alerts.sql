-- The days on which a store used more bread than it planned.
-- uses: current_sales, current_usage
SELECT
    store_id, business_date,
    s.record_id AS plan_record_id,
    u.record_id AS usage_record_id,
    12 * bread_total_projection AS projected_breads,
    bread_used_est,
    bread_used_est - projected_breads AS short_breads
FROM current_sales s
JOIN current_usage u USING (store_id, business_date)
WHERE short_breads > 0
