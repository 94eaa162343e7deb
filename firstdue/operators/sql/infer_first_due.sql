-- The earliest next payment date in each holding's recent history, under its new customer number.
-- uses: id_readings
SELECT loan_id, if(product = 'TARJETA DE CREDITO', cleaned_id, plain_id) AS customer_id,
       min(next_due) AS first_due
FROM delinquency_history
LEFT JOIN id_readings ON raw_id = customer_id_new
WHERE next_due IS NOT NULL AND year(obs_date) >= year($run_date) - 2
GROUP BY 1, 2
