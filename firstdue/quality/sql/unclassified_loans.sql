-- Mart rows without a risk class, and why.
-- uses: default_mart, never_pay_result
SELECT loan_id, customer_id, m.product, m.balance, fpd,
       CASE WHEN loan_id IS NULL OR customer_id IS NULL THEN 'unknown_id'
            WHEN m.product IS NULL THEN 'no_family'
            WHEN n.row_rank IS NULL THEN 'no_history'
            ELSE 'product_changed' END AS reason
FROM default_mart m
LEFT JOIN never_pay_result n USING (loan_id, customer_id)
WHERE m.risk_class IS NULL
