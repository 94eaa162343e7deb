-- Card snapshots and observations of up to three days before that disagree on being late.
-- uses: card_rows, conform_history
SELECT DISTINCT loan_id, customer_id, snapshot_date, dpd, obs_date, obs_dpd
FROM card_rows
JOIN conform_history USING (loan_id, customer_id)
WHERE obs_date BETWEEN snapshot_date - 3 AND snapshot_date AND (dpd > 0) <> (obs_dpd > 0)
