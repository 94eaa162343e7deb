-- Each distinct observation with a full key.
-- uses: conform_history
SELECT DISTINCT loan_id, customer_id, obs_date, obs_dpd
FROM conform_history
WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND obs_date IS NOT NULL
