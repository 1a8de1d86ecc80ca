-- The errors of three rules of thumb on each fold.
-- uses: demand_features, time_series_folds
WITH assigned AS (
    SELECT * FROM demand_features JOIN time_series_folds USING (store_id, business_date)
),
training AS (
    SELECT *, unnest(range(5 - train_folds, 5)) AS fold FROM assigned
),
by_store AS (
    SELECT
        fold, store_id,
        if(sum(total_sales) > 0, sum(bread_used_est) / sum(total_sales), NULL) AS rate
    FROM training
    GROUP BY fold, store_id
),
by_chain AS (
    SELECT
        fold, avg(bread_used_est) AS mean,
        if(sum(total_sales) > 0, sum(bread_used_est) / sum(total_sales), 0) AS rate
    FROM training
    GROUP BY fold
),
guesses AS (
    SELECT
        test_fold, bread_used_est,
        unnest(['lag_1', 'train_mean', 'sales_rate']) AS baseline,
        unnest([lag_1, c.mean, total_sales * coalesce(s.rate, c.rate)]) AS guess
    FROM assigned a
    JOIN by_chain c ON c.fold = a.test_fold
    LEFT JOIN by_store s ON s.fold = a.test_fold AND s.store_id = a.store_id
)
SELECT test_fold AS fold, baseline, count(*) AS test_rows, avg(abs(guess - bread_used_est)) AS mae
FROM guesses
GROUP BY test_fold, baseline
