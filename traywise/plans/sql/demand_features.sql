-- The days that have all five features and a label.
-- uses: usage_history
SELECT * FROM usage_history WHERE COLUMNS(*) IS NOT NULL
