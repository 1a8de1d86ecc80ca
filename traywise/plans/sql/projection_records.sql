-- The distinct sales projections, with non-finite numbers as nulls and the period of each date.
SELECT DISTINCT
    record_id, store_id, business_date, reported_at,
    year(business_date)::INT AS report_year,
    ((dayofyear(business_date) + 6) // 7)::INT AS week_no,
    if(isfinite(am_projected_sales), am_projected_sales, NULL) AS am,
    if(isfinite(pm_projected_sales), pm_projected_sales, NULL) AS pm
FROM projected_sales
