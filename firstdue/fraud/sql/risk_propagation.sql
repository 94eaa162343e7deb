-- Fifteen passes of averaging from holders to loans and back.
-- uses: openings, never_payers
WITH RECURSIVE scores(pass, customer_id, never_payer, score) AS (
    SELECT 0, customer_id, coalesce(never_payer, 0), coalesce(never_payer, 0)::DOUBLE
    FROM (SELECT DISTINCT customer_id FROM openings)
    LEFT JOIN never_payers USING (customer_id)
    UNION ALL
    SELECT pass + 1, customer_id, never_payer, 0.15 * never_payer + 0.85 * avg(loan_value)
    FROM (
        SELECT pass, customer_id, never_payer, avg(score) OVER (PARTITION BY loan_id) AS loan_value
        FROM scores
        JOIN openings USING (customer_id)
        WHERE pass < 15
    )
    GROUP BY pass, customer_id, never_payer
)
SELECT customer_id, never_payer, score FROM scores WHERE pass = 15
