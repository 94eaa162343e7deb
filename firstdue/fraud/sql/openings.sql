-- Each holding with known ids once, with its earliest opening day.
-- uses: portfolio_build
SELECT loan_id, customer_id, min(opened_date) AS opened_date
FROM portfolio_build
WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL
