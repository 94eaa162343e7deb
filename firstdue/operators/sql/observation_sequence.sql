-- Every observation in a first payment window, numbered.
-- uses: conform_history, fpd_at_close
SELECT loan_id, customer_id, first_due,
       row_number() OVER (PARTITION BY loan_id, customer_id, first_due
                          ORDER BY obs_date, obs_dpd DESC NULLS LAST)::INT AS seq,
       obs_date, obs_dpd, (obs_date - first_due)::INT AS day_offset
FROM conform_history
JOIN (SELECT DISTINCT loan_id, first_due FROM fpd_at_close) USING (loan_id)
WHERE obs_date BETWEEN first_due AND first_due + 30
