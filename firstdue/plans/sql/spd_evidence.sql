-- Holdings seen late in one of their own second payment windows.
-- uses: conform_history, spd_candidates
SELECT loan_id, customer_id, 1 AS spd_in_window, min(obs_date) AS spd_first_date,
       min(obs_dpd) AS spd_dpd, min(second_due) AS second_due
FROM conform_history
JOIN spd_candidates USING (loan_id, customer_id)
WHERE obs_dpd > 0 AND obs_date BETWEEN second_due AND second_due + 30
GROUP BY loan_id, customer_id
