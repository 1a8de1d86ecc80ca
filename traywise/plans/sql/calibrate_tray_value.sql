-- The greatest tray value that covers 90% of a store's weeks, found by trying every one.
-- uses: complete_week_days
WITH trials AS (
    SELECT store_id, v, actual_usage, 12 * sum(ceil(am / v) + ceil(pm / v * 0.5)) AS breads
    FROM (SELECT *, unnest(range(100, 601)) AS v FROM complete_week_days)
    GROUP BY store_id, v, report_year, week_no, actual_usage
),
scores AS (
    SELECT
        store_id, v, count(*) AS n, count(*) FILTER (breads >= actual_usage) AS covered,
        sum(breads)::BIGINT AS total, covered * 10 >= n * 9 AS suffices
    FROM trials
    GROUP BY store_id, v
)
SELECT
    store_id,
    max(n) AS n_weeks,
    (max(v) FILTER (suffices))::INT AS tray_value,
    arg_max(covered, v) FILTER (suffices) AS covered_weeks,
    arg_max(total, v) FILTER (suffices) AS projected_breads
FROM scores
GROUP BY store_id
