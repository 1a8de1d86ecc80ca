-- Each store's pairwise-complete correlations between eight weekly figures.
-- uses: projection_efficiency
WITH figures AS (
    SELECT store_id, record_id, figure, amount
    FROM projection_efficiency
    UNPIVOT INCLUDE NULLS (amount FOR figure IN (
        projected_total, projected_breads, actual_usage, theoretical_usage, usage_variance,
        usage_variance_usd, unused_breads_from_usage_variance, unused_breads_usd
    ))
)
SELECT
    store_id, a.figure AS column_a, b.figure AS column_b,
    count(a.amount + b.amount) AS n_pairs,
    CASE
        WHEN count(DISTINCT a.amount) FILTER (b.amount IS NOT NULL) > 1
         AND count(DISTINCT b.amount) FILTER (a.amount IS NOT NULL) > 1
        THEN round(corr(a.amount, b.amount), 3)
    END AS correlation
FROM figures a
JOIN figures b USING (store_id, record_id)
GROUP BY store_id, a.figure, b.figure
