-- The current usage of the planned bread per store and period.
-- uses: current_reports
SELECT store_id, report_year, week_no, actual_usage, theoretical_usage
FROM current_reports
WHERE item = 'Sub Roll'
