-- Loans, customers and balance per combination of flags and risk class.
-- uses: default_mart
SELECT fpd, spd, never_pay, risk_class, count(*) AS loans, count(DISTINCT customer_id) AS customers,
       sum(coalesce(balance, 0))::DECIMAL(28, 2) AS total_balance,
       count(*) / (SELECT count(*) FROM default_mart) AS loan_share
FROM default_mart
GROUP BY fpd, spd, never_pay, risk_class
