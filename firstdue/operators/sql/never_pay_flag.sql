-- The never pay test on every distinct latest state.
-- uses: latest_state, payment_evidence
SELECT DISTINCT s.*, paid_in_window, (last_obs_date - first_due)::INT AS days_since_first_due,
       if(paid_in_window = 0 AND last_obs_date - first_due - latest_dpd <= 15, 'Si', 'No')
           AS never_pay
FROM latest_state s
JOIN payment_evidence USING (loan_id, customer_id)
