-- The distinct daily sales records, with non-finite numbers as nulls and the period of each date.
SELECT DISTINCT
    record_id, store_id, business_date, sheet, reported_at,
    year(business_date)::INT AS report_year,
    ((dayofyear(business_date) + 6) // 7)::INT AS week_no,
    if(isfinite(COLUMNS('^total_|^bread_')), COLUMNS('^total_|^bread_'), NULL)
FROM daily_sales
