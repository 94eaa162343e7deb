-- The ten largest never-paid balances per month and product.
-- uses: default_mart
SELECT report_year, report_month, product,
       row_number() OVER (PARTITION BY report_year, report_month, product
                          ORDER BY balance DESC NULLS LAST, loan_id, customer_id)::INT AS place,
       loan_id, customer_id, balance, latest_dpd
FROM default_mart
WHERE risk_class = 'Nunca pago'
QUALIFY place <= 10
