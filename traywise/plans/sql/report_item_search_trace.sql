-- How the search for each tracked item ended on each sheet.
-- uses: item_searches
SELECT
    * EXCLUDE (sheet_key),
    CASE
        WHEN header_row IS NULL THEN 'no_header'
        WHEN item_row IS NULL THEN 'no_item_row'
        WHEN count(item_row) OVER (PARTITION BY store_id, file_name, item ORDER BY sheet_idx) = 1
            THEN 'used'
        ELSE 'shadowed'
    END AS outcome
FROM item_searches
