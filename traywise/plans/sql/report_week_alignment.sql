-- The shift in days at which a store's daily sales best add up to those that its reports state.
-- uses: current_sales, current_reports
WITH tried AS (
    SELECT
        store_id, report_year, week_no, adjusted_sales,
        unnest([-3, -2, -1, 0, 1, 2, 3]) AS shift_days
    FROM current_reports
    WHERE item = 'Sub Roll' AND adjusted_sales > 0 AND week_no < 53
), sums AS (
    SELECT
        t.store_id, t.report_year, t.week_no, shift_days,
        abs(sum(total_sales) / any_value(adjusted_sales) - 1) AS miss
    FROM tried t
    JOIN current_sales s
        ON s.store_id = t.store_id
        AND business_date - make_date(t.report_year, 1, 1) - 7 * (t.week_no - 1) - shift_days
            BETWEEN 0 AND 6
    GROUP BY t.store_id, t.report_year, t.week_no, shift_days
    HAVING count(total_sales) = 7
    QUALIFY count(*) OVER (PARTITION BY t.store_id, t.report_year, t.week_no) = 7
), medians AS (
    SELECT store_id, shift_days, count(*) AS n_weeks, median(miss) AS miss
    FROM sums
    GROUP BY store_id, shift_days
)
SELECT
    store_id, n_weeks, shift_days,
    miss AS best_error,
    max(if(shift_days = 0, miss, NULL)) OVER (PARTITION BY store_id) AS assumed_error
FROM medians
QUALIFY row_number() OVER (
    PARTITION BY store_id ORDER BY round(miss, 9), abs(shift_days), shift_days
) = 1
