-- The arrears of the second window's first late day, beside the window's smallest.
-- uses: spd_evidence, conform_history
SELECT loan_id, customer_id, spd_first_date, min(obs_dpd) AS spd_dpd, e.spd_dpd AS min_dpd
FROM spd_evidence e
JOIN conform_history USING (loan_id, customer_id)
WHERE obs_date = spd_first_date AND obs_dpd > 0
GROUP BY ALL
