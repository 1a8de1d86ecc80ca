-- Whether each planner week is read, and with whose totals.
-- uses: planner_blocks, planner_sales_entries
SELECT
    store_id, file_name, sheet_idx, row_no, date_cells, total_row,
    CASE
        WHEN date_cells < 5 THEN 'too_few_dates'
        WHEN total_row IS NULL THEN 'no_total'
        WHEN row_no < max(row_no) OVER (PARTITION BY sheet_key, total_row) THEN 'borrowed_total'
        ELSE 'ok'
    END AS status,
    (
        SELECT count(*) FROM planner_sales_entries e
        WHERE e.sheet_key = b.sheet_key AND e.row_no = b.row_no
    )::INT AS days_read
FROM planner_blocks b
