-- Errors of the last projection sent before each day, per store and weekday.
-- uses: projection_records, current_sales
WITH advance AS (
    SELECT store_id, business_date, am + pm AS projected
    FROM projection_records
    WHERE reported_at < business_date::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY store_id, business_date ORDER BY reported_at DESC, record_id DESC
    ) = 1
)
SELECT
    store_id,
    (isodow(business_date) - 1)::INT AS dow,
    count(*) AS n_days,
    avg(projected - total_sales) AS bias,
    avg(abs(projected - total_sales)) AS mae,
    sum(abs(projected - total_sales)) / nullif(sum(abs(total_sales)), 0) AS wape
FROM advance
JOIN current_sales USING (store_id, business_date)
WHERE projected IS NOT NULL AND total_sales IS NOT NULL
GROUP BY store_id, dow
