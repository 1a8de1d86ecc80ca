-- Each item's yearly waste at four levels of the chain.
-- uses: current_reports
SELECT
    item, report_year,
    CASE grouping(market, district, store_id)
        WHEN 7 THEN 'chain' WHEN 3 THEN 'market' WHEN 1 THEN 'district' ELSE 'store'
    END AS level,
    market, district, store_id,
    count(*) AS n_reports,
    count(DISTINCT store_id) AS n_stores,
    sum(-usage_variance) AS unused_units,
    sum(-usage_variance_usd) AS unused_usd,
    unused_units / nullif(sum(theoretical_usage), 0) AS waste_rate
FROM current_reports
LEFT JOIN store_directory USING (store_id)
WHERE theoretical_usage + usage_variance + usage_variance_usd IS NOT NULL
GROUP BY item, report_year, ROLLUP (market, district, store_id)
