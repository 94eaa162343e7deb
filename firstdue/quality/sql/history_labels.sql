-- The history's product and status texts with the labels that they are read as.
SELECT 'product' AS column_name, product AS raw_text,
       if(tidy = 'PRESTAMO DE AUTO/MOTO', 'PRESTAMO AUTO', tidy) AS label, count(*) AS row_count
FROM (SELECT product, upper(trim(product, ' ')) AS tidy FROM delinquency_history)
GROUP BY 2, 3
UNION ALL
SELECT 'loan_status', loan_status, upper(trim(loan_status, ' ')), count(*)
FROM delinquency_history
GROUP BY 2, 3
