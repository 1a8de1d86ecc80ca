-- The ten stores with the costliest waste per market and year.
-- uses: current_reports
WITH items AS (
    SELECT store_id, report_year, item, sum(-usage_variance_usd) AS cost
    FROM current_reports
    WHERE usage_variance_usd IS NOT NULL
    GROUP BY store_id, report_year, item
),
stores AS (
    SELECT
        store_id, report_year,
        round(sum(cost), 2) AS unused_usd,
        first(item ORDER BY round(cost, 2) DESC, item) AS worst_item
    FROM items
    GROUP BY store_id, report_year
)
SELECT
    market, report_year,
    row_number() OVER (PARTITION BY market, report_year ORDER BY unused_usd DESC, store_id)::INT
        AS waste_rank,
    store_id, unused_usd,
    unused_usd / sum(unused_usd) OVER (PARTITION BY market, report_year) AS market_share,
    worst_item
FROM stores
LEFT JOIN store_directory USING (store_id)
WHERE unused_usd > 0
QUALIFY waste_rank <= 10
