-- The planners' daily sales with the trays planned for them.
-- uses: plan_daily_totals, shift_projection_blocks
SELECT
    store_id, business_date, total_sales, 'Projection Sheet' AS sheet,
    bread_am_projection, bread_in_process_by_11, bread_pm_projection, bread_total_projection
FROM plan_daily_totals
LEFT JOIN shift_projection_blocks USING (store_id, business_date)
