-- The features of each store's newest day, complete or not.
-- uses: usage_history
SELECT * FROM usage_history
QUALIFY business_date = max(business_date) OVER (PARTITION BY store_id)
