-- Daily sales records per market and sending day, and how late they were.
-- uses: sales_records
SELECT
    market,
    reported_at::DATE AS reported_day,
    count(*) AS n_records,
    count(*) FILTER (reported_at::DATE - business_date > 1) AS late_records,
    count(*) FILTER (reported_at::DATE < business_date) AS future_records,
    max(reported_at::DATE - business_date)::INT AS max_delay_days
FROM sales_records
LEFT JOIN store_directory USING (store_id)
GROUP BY market, reported_day
