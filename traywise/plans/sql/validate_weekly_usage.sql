-- The rules that each weekly usage record breaks.
-- uses: usage_records
WITH findings AS (
    SELECT record_id, store_id, item, file_name, unnest([
        if(week_no IS NULL OR report_year IS NULL, 'no_period', NULL),
        if(week_no < 1 OR week_no > 53, 'week_out_of_range', NULL),
        if(actual_usage IS NULL OR theoretical_usage IS NULL, 'missing_usage', NULL),
        if(actual_usage < 0 OR theoretical_usage < 0, 'negative_usage', NULL),
        if(
            abs(usage_variance - (theoretical_usage - actual_usage)) > 0.015,
            'variance_mismatch', NULL
        ),
        if(sign(usage_variance) * sign(usage_variance_usd) < 0, 'cost_sign', NULL)
    ]) AS rule
    FROM usage_records
)
SELECT record_id, rule, store_id, item, file_name FROM findings WHERE rule IS NOT NULL
