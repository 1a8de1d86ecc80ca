-- The first sales entry per store and date, and whether the others agree with it.
-- uses: planner_sales_entries
SELECT
    store_id, business_date, total_sales, file_name, row_no, col_no,
    count(*) OVER day AS n_candidates,
    count(DISTINCT total_sales) OVER day > 1 AS conflicting
FROM planner_sales_entries
WINDOW day AS (PARTITION BY store_id, business_date)
QUALIFY row_number() OVER (day ORDER BY file_name, sheet_idx, row_no, col_no) = 1
