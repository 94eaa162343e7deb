-- Every ordered pair of different customers who share a loan.
-- uses: openings
SELECT DISTINCT a.customer_id, b.customer_id AS partner_id
FROM openings a
JOIN openings b ON b.loan_id = a.loan_id AND b.customer_id <> a.customer_id
