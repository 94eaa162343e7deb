-- Each row of the earlier mart, with the history that it has not seen.
-- uses: mart_replay, conform_history
SELECT m.loan_id, m.customer_id, fpd, spd, never_pay, risk_class, latest_dpd,
       count(obs_date) AS unseen_rows, max(obs_date) AS newest_obs_date,
       count(*) FILTER (fpd = 'No' AND obs_dpd > 0 AND obs_date - first_due BETWEEN 0 AND 30) > 0
           AS fpd_missed,
       count(*) FILTER (spd = 'No' AND obs_dpd > 0 AND obs_date - second_due BETWEEN 0 AND 30) > 0
           AS spd_missed
FROM mart_replay m
LEFT JOIN conform_history h
  ON h.loan_id = m.loan_id AND h.customer_id = m.customer_id
 AND (obs_date > $earlier_run_date OR loaded_at >= $earlier_run_date + 1)
GROUP BY m.loan_id, m.customer_id, fpd, spd, never_pay, risk_class, latest_dpd
