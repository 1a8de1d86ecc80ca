-- Each model column's last 28 days against its earlier ones.
-- uses: demand_features
WITH stacked AS (
    UNPIVOT demand_features
    ON total_sales, dow, lag_1, roll7, sales_roll7, bread_used_est
    INTO NAME feature VALUE x
), levels AS (
    SELECT
        feature,
        business_date > (SELECT max(business_date) - 28 FROM daily_usage) AS recent,
        x
    FROM stacked
), gaps AS (
    SELECT
        feature, recent,
        abs(
            count(*) FILTER (recent) OVER so_far / count(*) FILTER (recent) OVER whole
            - count(*) FILTER (NOT recent) OVER so_far / count(*) FILTER (NOT recent) OVER whole
        ) AS gap,
        x < min(x) FILTER (NOT recent) OVER whole
            OR x > max(x) FILTER (NOT recent) OVER whole AS unseen
    FROM levels
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
)
SELECT
    feature,
    count(*) FILTER (NOT recent) AS earlier_rows,
    count(*) FILTER (recent) AS recent_rows,
    max(gap) AS ks_distance,
    count(*) FILTER (unseen) / recent_rows AS unseen_share
FROM gaps
GROUP BY feature
HAVING earlier_rows > 0 AND recent_rows > 0
