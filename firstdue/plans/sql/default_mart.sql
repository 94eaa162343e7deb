-- One row per holding with the three flags and its risk class.
-- uses: fpd_spd, never_pay_result
SELECT f.*, never_pay, risk_class, coalesce(n.latest_dpd, fpd_dpd) AS latest_dpd,
       coalesce(n.loan_status, '') AS loan_status,
       year(f.first_due)::INT AS report_year, month(f.first_due)::INT AS report_month
FROM (SELECT DISTINCT * FROM fpd_spd) f
LEFT JOIN never_pay_result n USING (loan_id, customer_id, product)
