-- The newest weekly usage record per store, item and real period.
-- uses: usage_records
SELECT * FROM usage_records
WHERE report_year IS NOT NULL AND week_no BETWEEN 1 AND 53
QUALIFY row_number() OVER (
    PARTITION BY store_id, item, report_year, week_no ORDER BY reported_at DESC, record_id DESC
) = 1
