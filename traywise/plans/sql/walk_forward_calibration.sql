-- Each fully planned week against the mean usage per tray of the store's earlier ones.
-- uses: plan_usage_reconciliation
WITH weeks AS (
    SELECT *, projected_breads / 12 AS projected_total
    FROM plan_usage_reconciliation
    WHERE status = 'complete' AND projected_breads > 0 AND theoretical_usage IS NOT NULL
)
SELECT
    w.store_id, w.report_year, w.week_no, w.projected_total,
    count(e.store_id) AS prior_weeks,
    avg(e.theoretical_usage / e.projected_total) AS calibration_scale,
    w.projected_total * calibration_scale AS calibrated_usage,
    calibrated_usage - w.theoretical_usage AS error_vs_theoretical,
    calibrated_usage - w.actual_usage AS error_vs_actual
FROM weeks w
LEFT JOIN weeks e
    ON e.store_id = w.store_id AND (e.report_year, e.week_no) < (w.report_year, w.week_no)
GROUP BY
    w.store_id, w.report_year, w.week_no, w.projected_total, w.theoretical_usage, w.actual_usage
