-- Second payment results without the holdings that defaulted on the first payment.
-- uses: spd_result, fpd_result
SELECT * FROM spd_result
ANTI JOIN (FROM fpd_result WHERE fpd = 'Si') USING (loan_id, customer_id)
