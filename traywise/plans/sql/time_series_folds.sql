-- Each feature row's place in five expanding folds over the shared date axis.
-- uses: demand_features
WITH indexed AS (
    SELECT
        store_id, business_date,
        (dense_rank() OVER (ORDER BY business_date) - 1)::INT AS date_index,
        (SELECT count(DISTINCT business_date) FROM demand_features) AS n
    FROM demand_features
)
SELECT
    store_id, business_date, date_index,
    if(date_index >= n - 5 * (n // 6), (date_index - (n - 5 * (n // 6))) // (n // 6), NULL)::INT
        AS test_fold,
    coalesce(4 - test_fold, 5) AS train_folds
FROM indexed
WHERE n >= 6
