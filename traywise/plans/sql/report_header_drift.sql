-- The distinct header rows, their use, and the metrics that they lose or double.
-- uses: report_readings, metric_headers
WITH headers AS (
    SELECT store_id, file_name, string_agg(label, '|' ORDER BY col_no) AS layout
    FROM report_readings
    WHERE label <> ''
    GROUP BY store_id, file_name, sheet_idx, row_no
    HAVING bool_or(lower(label) = 'item')
),
pieces AS (
    SELECT layout, unnest(string_split(layout, '|')) AS label
    FROM (SELECT DISTINCT layout FROM headers)
),
present AS (
    SELECT layout, count(*) AS copies
    FROM pieces
    JOIN metric_headers USING (label)
    GROUP BY layout, label
)
SELECT
    layout,
    count(*) AS header_rows,
    count(DISTINCT (store_id, file_name)) AS n_files,
    count(DISTINCT store_id) AS n_stores,
    (SELECT 11 - count(*) FROM present p WHERE p.layout = h.layout)::INT AS missing_metrics,
    (SELECT count(*) FROM present p WHERE p.layout = h.layout AND copies > 1)::INT
        AS repeated_metrics
FROM headers h
GROUP BY layout
