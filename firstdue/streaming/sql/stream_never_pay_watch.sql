-- Each holding's latest arrears and never pay flag, from its observations since first due.
-- uses: portfolio_build, conform_history
SELECT *, if(paid_in_window = 0 AND last_obs_date - first_due - latest_dpd <= 15, 'Si', 'No')
              AS never_pay
FROM (
    SELECT loan_id, customer_id, first_due, max(obs_date) AS last_obs_date,
           first(obs_dpd ORDER BY obs_date DESC, obs_dpd DESC) AS latest_dpd,
           bool_and(obs_dpd = 0)::INT AS paid_in_window
    FROM (
        SELECT loan_id, customer_id, min(first_due) AS first_due FROM portfolio_build GROUP BY ALL
    )
    JOIN conform_history USING (loan_id, customer_id)
    WHERE obs_dpd IS NOT NULL AND obs_date >= first_due
    GROUP BY ALL
)
