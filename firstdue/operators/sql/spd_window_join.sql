-- Every observation in a second payment window.
-- uses: conform_history, fpd_at_close
SELECT loan_id, customer_id, second_due, obs_date, obs_dpd,
       (obs_date - second_due)::INT AS day_offset
FROM conform_history
JOIN (SELECT DISTINCT loan_id, customer_id, second_due FROM fpd_at_close)
  USING (loan_id, customer_id)
WHERE obs_date BETWEEN second_due AND second_due + 30
