-- The planner rows with three or more dates; those with five also get their total row.
-- uses: planner_readings
WITH date_rows AS (
    SELECT sheet_key, store_id, file_name, sheet_idx, row_no, count(*)::INT AS date_cells
    FROM planner_readings
    WHERE date_like
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT d.*, min(t.row_no) FILTER (date_cells >= 5) AS total_row
FROM date_rows d
LEFT JOIN (SELECT * FROM planner_readings WHERE col_no = 3 AND lower(label) = 'total') t
    ON t.sheet_key = d.sheet_key AND t.row_no BETWEEN d.row_no AND d.row_no + 25
GROUP BY ALL
