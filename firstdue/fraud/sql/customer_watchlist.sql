-- Customers with a flagged loan, ranked.
-- uses: default_mart
SELECT *, rank() OVER (ORDER BY never_pay_loans DESC, flagged_loans DESC, flagged_balance DESC)
              AS priority
FROM (
    SELECT customer_id, count(*) AS loans, count(*) FILTER (flagged) AS flagged_loans,
           count(*) FILTER (fpd = 'Si') AS fpd_loans,
           count(*) FILTER (spd = 'Si') AS spd_loans,
           count(*) FILTER (never_pay = 'Si') AS never_pay_loans,
           (sum(coalesce(balance, 0)) FILTER (flagged))::DECIMAL(28, 2) AS flagged_balance,
           min(first_due) FILTER (flagged) AS first_flagged_due
    FROM (SELECT *, 'Si' IN (fpd, spd, never_pay) AS flagged FROM default_mart)
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
WHERE flagged_loans > 0
