-- Loans that fell from over 30 days late to at most 30 within a month, but owe no less than before.
-- uses: monthly_book
SELECT b.loan_id, b.product, b.snapshot_date, b.dpd, b.balance, a.snapshot_date AS previous_date,
       a.dpd AS previous_dpd, a.balance AS previous_balance,
       b.product IS DISTINCT FROM 'TARJETA DE CREDITO' AS conclusive
FROM monthly_book b
JOIN monthly_book a ON a.loan_id = b.loan_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
WHERE a.dpd > 30 AND b.dpd BETWEEN 0 AND 30 AND a.balance > 0 AND b.balance >= a.balance
