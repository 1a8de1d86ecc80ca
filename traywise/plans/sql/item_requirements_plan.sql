-- Each projected week's units and cost of every item, at the rates of the latest earlier reports.
-- uses: current_projections, current_reports
WITH weeks AS (
    SELECT store_id, report_year, week_no, count(*) AS n_days, sum(am + pm) AS projected_total_sales
    FROM current_projections
    WHERE am >= 0 AND pm >= 0
    GROUP BY ALL
), rates AS (
    SELECT
        store_id, item, avg_upk,
        report_year::BIGINT * 100 + week_no AS period,
        usage_variance_usd / nullif(usage_variance, 0) AS cost
    FROM current_reports
)
SELECT
    store_id, item, report_year, week_no, n_days, projected_total_sales,
    arg_max(avg_upk, period) FILTER (avg_upk > 0) AS upk,
    arg_max(cost, period) FILTER (cost > 0) AS unit_cost,
    upk * projected_total_sales / 1000 AS required_units,
    required_units * unit_cost AS required_usd
FROM weeks
JOIN rates USING (store_id)
WHERE period < report_year * 100 + week_no
GROUP BY store_id, item, report_year, week_no, n_days, projected_total_sales
