-- The rules that each daily sales record breaks.
-- uses: sales_records
WITH findings AS (
    SELECT record_id, store_id, business_date, unnest([
        if(total_sales IS NULL, 'missing_sales', NULL),
        if(
            total_sales < 0 OR bread_am_projection < 0 OR bread_in_process_by_11 < 0
                OR bread_pm_projection < 0 OR bread_total_projection < 0,
            'negative_value', NULL
        ),
        if(
            (bread_am_projection IS NULL) <> (bread_pm_projection IS NULL),
            'one_shift_missing', NULL
        ),
        if(
            abs(bread_total_projection - (bread_am_projection + bread_pm_projection)) > 0.000001
                OR (bread_total_projection IS NULL)
                    <> (bread_am_projection + bread_pm_projection IS NULL),
            'total_mismatch', NULL
        ),
        if(business_date > reported_at::DATE, 'future_date', NULL)
    ]) AS rule
    FROM sales_records
)
SELECT record_id, rule, store_id, business_date FROM findings WHERE rule IS NOT NULL
