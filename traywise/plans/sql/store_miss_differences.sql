-- Per store and its market, the mean weekly miss at 300 dollars a tray less that at 275.
-- uses: complete_week_days
WITH weeks AS (
    SELECT
        store_id,
        abs(12 * sum(ceil(am / 300) + ceil(pm / 300 * 0.5)) - actual_usage)
            - abs(12 * sum(ceil(am / 275) + ceil(pm / 275 * 0.5)) - actual_usage) AS difference
    FROM complete_week_days
    GROUP BY store_id, report_year, week_no, actual_usage
)
SELECT market, store_id, avg(difference) AS difference
FROM weeks
LEFT JOIN store_directory USING (store_id)
GROUP BY market, store_id
