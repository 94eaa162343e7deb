-- The customers with a never-paid loan.
-- uses: default_mart
SELECT DISTINCT customer_id, 1 AS never_payer FROM default_mart WHERE never_pay = 'Si'
