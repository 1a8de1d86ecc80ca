-- The distinct weekly usage records, with non-finite metrics as nulls.
SELECT DISTINCT
    record_id, store_id, item, week_no, report_year, file_name, reported_at,
    if(isfinite(COLUMNS('usage|sales|upk|cogs')), COLUMNS('usage|sales|upk|cogs'), NULL)
FROM weekly_usage
