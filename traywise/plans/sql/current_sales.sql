-- The newest sales record per store and date.
-- uses: sales_records
SELECT * FROM sales_records
QUALIFY row_number() OVER (
    PARTITION BY store_id, business_date ORDER BY reported_at DESC, record_id DESC
) = 1
