-- Each store's usage per 1000 dollars against the other stores of its district.
-- uses: current_reports
SELECT
    store_id, item, report_year, week_no, district, actual_upk,
    count(*) OVER peers AS n_peers,
    avg(actual_upk) OVER peers AS peer_upk,
    actual_upk - peer_upk AS upk_gap,
    rank() OVER (PARTITION BY district, item, report_year, week_no ORDER BY actual_upk DESC)::INT
        AS upk_rank
FROM current_reports
JOIN store_directory USING (store_id)
WHERE actual_upk IS NOT NULL AND district IS NOT NULL
WINDOW peers AS (
    PARTITION BY district, item, report_year, week_no ORDER BY store_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
