-- The distinct cells of reports and planners, with every way of reading them.
WITH cells AS (
    SELECT 'report' AS source, * FROM report_cells
    UNION
    SELECT 'plan', * FROM plan_cells
),
texts AS (
    SELECT *,
        regexp_replace(text_value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS label,
        [
            TRY_CAST(regexp_extract(
                bare,
                '^[\t-\r\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$',
                1
            ) AS DOUBLE)
            FOR bare IN [translate(text_value, ',$', ''), translate(text_value, ',$%', '')]
        ] AS written
    FROM cells
)
SELECT
    source, store_id, file_name, sheet_idx, sheet, row_no, col_no, label, ts_value,
    if(isfinite(num_value), num_value, if(isfinite(written[1]), written[1], NULL)) AS amount,
    if(isfinite(num_value), num_value, if(isfinite(written[2]), written[2], NULL)) AS metric,
    ts_value IS NOT NULL OR regexp_full_match(label, '\d{1,2}/\d{1,2}') AS date_like,
    if(date_like, coalesce(ts_value, try_strptime(label || '/2025', '%m/%d/%Y')), NULL)::DATE
        AS cell_date
FROM texts
