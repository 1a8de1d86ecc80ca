-- The days that have a label and all five features of the evening before.
-- uses: usage_history
WITH shifted AS (
    SELECT
        store_id, business_date,
        lag(total_sales) OVER series AS sales_lag_1,
        dow, lag_1,
        lag(roll7) OVER series AS roll7,
        lag(sales_roll7) OVER series AS sales_roll7,
        bread_used_est
    FROM usage_history
    WINDOW series AS (PARTITION BY store_id ORDER BY business_date)
)
SELECT * FROM shifted WHERE COLUMNS(*) IS NOT NULL
