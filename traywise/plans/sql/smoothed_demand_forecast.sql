-- Exponential smoothing per store and weekday, step by step, under the store's best weight.
-- uses: current_usage
WITH RECURSIVE series AS (
    SELECT
        store_id, dow, bread_used_est AS y,
        row_number() OVER (PARTITION BY store_id, dow ORDER BY business_date) AS step,
        count(*) OVER (PARTITION BY store_id, dow) AS n_days
    FROM current_usage
    WHERE bread_used_est > 0
),
states AS (
    SELECT
        store_id, dow, step, n_days, unnest(range(1, 10)) / 10 AS alpha, y AS level, 0e0 AS missed
    FROM series
    WHERE step = 1
    UNION ALL
    SELECT
        s.store_id, s.dow, s.step, s.n_days, alpha,
        level + alpha * (y - level), missed + abs(y - level)
    FROM states t
    JOIN series s ON s.store_id = t.store_id AND s.dow = t.dow AND s.step = t.step + 1
),
fits AS (
    SELECT *, round(sum(missed) OVER (PARTITION BY store_id, alpha), 6) AS store_missed
    FROM states
    WHERE step = n_days
)
SELECT store_id, dow, n_days, alpha, level AS forecast, missed / nullif(n_days - 1, 0) AS mae
FROM fits
QUALIFY row_number() OVER (PARTITION BY store_id, dow ORDER BY store_missed, alpha) = 1
