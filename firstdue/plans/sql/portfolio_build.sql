-- All snapshots with their effective first due date, which for cards is the inferred one.
-- uses: portfolio_union, infer_first_due
SELECT s.*, if(product = 'TARJETA DE CREDITO', i.first_due, source_first_due) AS first_due
FROM portfolio_union s
LEFT JOIN infer_first_due i USING (loan_id, customer_id)
