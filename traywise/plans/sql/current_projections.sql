-- The newest sales projection per store and date.
-- uses: projection_records
SELECT * FROM projection_records
QUALIFY row_number() OVER (
    PARTITION BY store_id, business_date ORDER BY reported_at DESC, record_id DESC
) = 1
