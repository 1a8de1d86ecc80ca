-- Every usage record with its line number in its store's history.
-- uses: usage_records
SELECT
    * EXCLUDE (reported_at) REPLACE (nullif(item, '') AS item, nullif(file_name, '') AS file_name),
    row_number() OVER (
        PARTITION BY store_id ORDER BY report_year NULLS LAST, week_no NULLS LAST, u.item, record_id
    ) AS line_no
FROM usage_records u
