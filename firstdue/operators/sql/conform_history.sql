-- Every history row with a clean id, product and status.
-- uses: id_readings
SELECT obs_date, loan_id, cleaned_id AS customer_id,
       if(label = 'PRESTAMO DE AUTO/MOTO', 'PRESTAMO AUTO', label) AS product,
       obs_dpd, next_due, opened_date, upper(trim(loan_status, ' ')) AS loan_status, loaded_at
FROM (SELECT *, upper(trim(product, ' ')) AS label FROM delinquency_history) h
LEFT JOIN id_readings ON raw_id = h.customer_id
