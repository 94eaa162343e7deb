-- The defaulters that the never pay model learns from or scores, with their early arrears.
-- uses: default_mart, daily_dpd
SELECT m.loan_id, m.customer_id, first_due, (never_pay = 'Si')::INT AS label,
       coalesce(arg_max(dpd, obs_date), 0) AS early_dpd
FROM default_mart m
LEFT JOIN daily_dpd d
  ON d.loan_id = m.loan_id AND d.customer_id = m.customer_id AND obs_date <= first_due + 30
WHERE fpd = 'Si' AND never_pay IS NOT NULL
GROUP BY ALL
