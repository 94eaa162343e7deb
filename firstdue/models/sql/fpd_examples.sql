-- The holdings that the first payment model learns from or scores, with outcome and segment.
-- uses: default_mart
SELECT loan_id, customer_id, first_due, (fpd = 'Si')::INT AS label,
       (product, amount > 2500, first_due - opened_date > 40)::VARCHAR AS segment
FROM default_mart
WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
