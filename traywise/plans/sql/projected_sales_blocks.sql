-- The first AM and PM sales projection per store and date in the planners.
-- uses: planner_readings
WITH blocks AS (
    SELECT a.sheet_key, a.row_no
    FROM planner_readings a
    JOIN planner_readings p ON p.sheet_key = a.sheet_key AND p.row_no = a.row_no + 1
    WHERE a.col_no = 3 AND lower(a.label) = 'am projected'
      AND p.col_no = 3 AND lower(p.label) = 'pm projected'
)
SELECT
    d.store_id, d.cell_date AS business_date,
    am.amount AS am_projected_sales, pm.amount AS pm_projected_sales,
    d.file_name, b.row_no
FROM blocks b
JOIN planner_readings d ON d.sheet_key = b.sheet_key AND d.row_no = b.row_no - 7
LEFT JOIN planner_readings am
    ON am.sheet_key = b.sheet_key AND am.row_no = b.row_no AND am.col_no = d.col_no
LEFT JOIN planner_readings pm
    ON pm.sheet_key = b.sheet_key AND pm.row_no = b.row_no + 1 AND pm.col_no = d.col_no
WHERE d.ts_value IS NOT NULL AND d.col_no BETWEEN 4 AND 10
QUALIFY row_number() OVER (
    PARTITION BY d.store_id, d.cell_date ORDER BY d.file_name, d.sheet_idx, b.row_no, d.col_no
) = 1
