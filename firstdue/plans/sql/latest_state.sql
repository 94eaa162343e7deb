-- Every pairing of a snapshot with a history row of one of its holding's last observed days.
-- uses: portfolio_build, last_observation, conform_history
SELECT snapshot_date, customer_id, loan_id, p.product, amount, balance, dpd, p.opened_date,
       source_first_due, first_due, second_due, last_obs_date, obs_dpd AS latest_dpd, loan_status
FROM portfolio_build p
JOIN last_observation USING (loan_id, customer_id)
JOIN conform_history USING (loan_id, customer_id)
WHERE obs_date = last_obs_date
