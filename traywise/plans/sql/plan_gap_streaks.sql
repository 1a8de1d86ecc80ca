-- Runs of two or more consecutive weeks whose plans miss usage on the same side.
-- uses: plan_usage_reconciliation
WITH weeks AS (
    SELECT store_id, report_year, week_no, round(gap_vs_actual, 6) AS gap
    FROM plan_usage_reconciliation
    WHERE status = 'complete' AND gap <> 0
),
marked AS (
    SELECT *, lag(week_no) OVER w = week_no - 1 AND lag(gap) OVER w * gap > 0 AS continues
    FROM weeks
    WINDOW w AS (PARTITION BY store_id, report_year ORDER BY week_no)
),
runs AS (
    SELECT *,
        max(if(continues, NULL, week_no)) OVER (PARTITION BY store_id, report_year ORDER BY week_no)
            AS first_week
    FROM marked
)
SELECT
    store_id, report_year, first_week,
    max(week_no) AS last_week,
    if(max(gap) > 0, 'over', 'under') AS direction,
    count(*) AS n_weeks,
    sum(gap) AS total_gap,
    if(max(gap) > 0, max(gap), min(gap)) AS worst_gap
FROM runs
GROUP BY store_id, report_year, first_week
HAVING count(*) >= 2
