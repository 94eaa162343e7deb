-- Holdings seen late within 30 days of their earliest first or second due date.
-- uses: portfolio_build, conform_history
WITH dues AS (
    SELECT loan_id, customer_id, 'fpd' AS signal, min(first_due) AS due_date
    FROM portfolio_build GROUP BY loan_id, customer_id
    UNION ALL
    SELECT loan_id, customer_id, 'spd', min(second_due)
    FROM portfolio_build GROUP BY loan_id, customer_id
)
SELECT loan_id, customer_id, signal, due_date, min(obs_date) AS first_late_date,
       min(obs_dpd) AS min_dpd
FROM dues
JOIN conform_history USING (loan_id, customer_id)
WHERE obs_dpd > 0 AND obs_date BETWEEN due_date AND due_date + 30
GROUP BY ALL
