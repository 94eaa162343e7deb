-- One days-past-due value per holding and observed day.
-- uses: conform_history
SELECT loan_id, customer_id, obs_date, max(obs_dpd) AS dpd, min(obs_dpd) AS min_dpd,
       count(*) AS row_count, count(DISTINCT obs_dpd) > 1 AS conflict
FROM conform_history
WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
  AND obs_date IS NOT NULL AND obs_dpd IS NOT NULL
GROUP BY ALL
