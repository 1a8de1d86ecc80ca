-- The exact numbers of lines, stores and files of each item name.
-- uses: item_lines
SELECT
    item,
    item IN (SELECT item FROM tracked_items) AS tracked,
    count(*) AS n_lines,
    count(DISTINCT store_id) AS n_stores,
    count(DISTINCT (store_id, file_name)) AS n_files
FROM item_lines
GROUP BY item
