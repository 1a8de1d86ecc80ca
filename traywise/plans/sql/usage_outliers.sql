-- Weeks more than five median deviations from their store's median usage per 1000 dollars.
-- uses: current_reports
WITH norms AS (
    SELECT store_id, item, median(actual_upk) AS median_upk, mad(actual_upk) AS mad_upk
    FROM current_reports
    GROUP BY store_id, item
    HAVING count(actual_upk) >= 8
)
SELECT
    store_id, item, report_year, week_no, record_id, actual_upk, median_upk, mad_upk,
    (actual_upk - median_upk) / mad_upk AS score
FROM current_reports
JOIN norms USING (store_id, item)
WHERE mad_upk >= 0.000001 AND abs(round(score, 6)) > 5
