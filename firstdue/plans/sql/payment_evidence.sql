-- Whether all of a holding's windows since first due are observed, and only as clear.
-- uses: latest_state, conform_history
WITH windows AS (
    SELECT s.loan_id, s.customer_id, bool_and(obs_dpd IS NOT DISTINCT FROM 0) AS clear
    FROM (SELECT DISTINCT loan_id, customer_id, first_due, last_obs_date FROM latest_state) s
    LEFT JOIN conform_history h
      ON h.loan_id = s.loan_id AND h.customer_id = s.customer_id
     AND obs_date BETWEEN first_due AND last_obs_date
    GROUP BY s.loan_id, s.customer_id, first_due, last_obs_date
)
SELECT loan_id, customer_id, bool_and(clear)::INT AS paid_in_window
FROM windows
GROUP BY ALL
