-- Span, gaps and filled values of each store's daily sales.
-- uses: current_sales
WITH steps AS (
    SELECT *,
        lead(business_date) OVER (PARTITION BY store_id ORDER BY business_date) - business_date - 1
            AS gap_after
    FROM current_sales
)
SELECT
    store_id,
    count(*) AS n_days,
    min(business_date) AS first_date,
    max(business_date) AS last_date,
    last_date - first_date + 1 - n_days AS missing_days,
    coalesce(max(gap_after), 0) AS longest_gap,
    first(business_date + 1 ORDER BY gap_after DESC, business_date) FILTER (gap_after > 0)
        AS gap_start,
    count(total_sales) AS sales_days,
    count(bread_total_projection) AS planned_days
FROM steps
GROUP BY store_id
