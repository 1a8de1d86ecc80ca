-- The steps of the search for each tracked item on each sheet that mentions it.
-- uses: report_readings, report_headers
WITH anchors AS (
    SELECT sheet_key, store_id, file_name, sheet_idx, item, min(row_no) AS anchor_row
    FROM report_readings
    JOIN tracked_items ON item = label
    GROUP BY ALL
),
headed AS (
    SELECT a.*, max(header_row) AS header_row, arg_max(key_col, header_row) AS key_col
    FROM anchors a
    LEFT JOIN report_headers h
        ON h.sheet_key = a.sheet_key AND header_row BETWEEN anchor_row - 60 AND anchor_row
    GROUP BY ALL
)
SELECT h.*, min(c.row_no) AS item_row
FROM headed h
LEFT JOIN report_readings c
    ON c.sheet_key = h.sheet_key AND c.label = item AND c.col_no = key_col AND c.row_no > header_row
GROUP BY ALL
