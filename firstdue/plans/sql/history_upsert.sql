-- The last loaded version of each observation.
-- uses: conform_history
SELECT loan_id, customer_id, obs_date, obs_dpd, next_due, loan_status, loaded_at
FROM conform_history
WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND obs_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id, customer_id, obs_date
    ORDER BY loaded_at DESC NULLS LAST, obs_dpd DESC NULLS LAST, next_due DESC NULLS LAST,
             loan_status DESC NULLS LAST
)
