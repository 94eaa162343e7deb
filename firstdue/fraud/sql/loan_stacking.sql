-- Holdings whose customer opened at least two other loans in the preceding 30 days.
-- uses: openings, default_mart
SELECT stacked.*, fpd, never_pay
FROM (
    SELECT a.loan_id, a.customer_id, a.opened_date, count(*) AS recent_loans
    FROM openings a
    JOIN openings b ON b.customer_id = a.customer_id AND b.loan_id <> a.loan_id
    WHERE b.opened_date BETWEEN a.opened_date - 30 AND a.opened_date
    GROUP BY ALL
) stacked
LEFT JOIN default_mart USING (loan_id, customer_id)
WHERE recent_loans >= 2
