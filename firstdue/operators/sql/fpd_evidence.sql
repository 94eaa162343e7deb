-- Holdings seen late in a first payment window of any of their loan's holders.
-- uses: conform_history, fpd_at_close
SELECT h.loan_id, h.customer_id, min(obs_date) AS first_late_date, min(obs_dpd) AS min_dpd,
       min(first_due) AS first_due, 1 AS fpd_in_window
FROM conform_history h
JOIN fpd_at_close s ON s.loan_id = h.loan_id AND obs_date BETWEEN first_due AND first_due + 30
WHERE obs_dpd > 0
GROUP BY h.loan_id, h.customer_id
