-- Every real date of a planner week whose column has an amount in the total row.
-- uses: planner_blocks, planner_readings
SELECT b.*, d.col_no, d.cell_date AS business_date, t.amount AS total_sales
FROM planner_blocks b
JOIN planner_readings d ON d.sheet_key = b.sheet_key AND d.row_no = b.row_no
JOIN planner_readings t
    ON t.sheet_key = b.sheet_key AND t.row_no = b.total_row AND t.col_no = d.col_no
WHERE d.cell_date IS NOT NULL AND t.amount IS NOT NULL
