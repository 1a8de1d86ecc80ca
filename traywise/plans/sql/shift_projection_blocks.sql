-- The last tray plan per store and date in the planners' side tables.
-- uses: planner_readings
WITH side_rows AS (
    SELECT
        sheet_key, store_id, file_name, sheet_idx, row_no,
        count(*) FILTER (col_no = 16 AND lower(label) = 'am' OR col_no = 18 AND lower(label) = 'pm')
            = 2 AS is_header,
        max(cell_date) FILTER (col_no = 15) AS business_date,
        max(amount) FILTER (col_no = 16) AS bread_am_projection,
        max(amount) FILTER (col_no = 17) AS bread_in_process_by_11,
        max(amount) FILTER (col_no = 18) AS bread_pm_projection
    FROM planner_readings
    GROUP BY ALL
)
SELECT
    store_id, business_date, bread_am_projection, bread_in_process_by_11, bread_pm_projection,
    bread_am_projection + bread_pm_projection AS bread_total_projection,
    file_name, row_no
FROM side_rows r
WHERE business_date IS NOT NULL AND EXISTS (
    SELECT 1 FROM side_rows h
    WHERE h.is_header AND h.sheet_key = r.sheet_key AND r.row_no - h.row_no BETWEEN 1 AND 7
)
QUALIFY row_number() OVER (
    PARTITION BY store_id, business_date ORDER BY file_name DESC, sheet_idx DESC, row_no DESC
) = 1
