-- The unit cost that each period's variances imply for an item, against the period before.
-- uses: current_reports
WITH costs AS (
    SELECT
        item, report_year, week_no,
        count(*) AS n_reports,
        0 - sum(usage_variance) AS unused_units,
        sum(abs(usage_variance_usd)) / sum(abs(usage_variance)) AS unit_cost
    FROM current_reports
    WHERE (usage_variance > 0 AND usage_variance_usd > 0)
        OR (usage_variance < 0 AND usage_variance_usd < 0)
    GROUP BY item, report_year, week_no
)
SELECT
    *,
    lag(unit_cost) OVER (PARTITION BY item ORDER BY report_year, week_no) AS previous_unit_cost,
    (unit_cost - previous_unit_cost) / previous_unit_cost AS cost_change,
    (unit_cost - previous_unit_cost) * unused_units AS price_effect_usd
FROM costs
