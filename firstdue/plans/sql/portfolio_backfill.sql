-- Control totals of the portfolio per close and product.
-- uses: portfolio_build
SELECT snapshot_date, product, count(*) AS row_count, count(DISTINCT loan_id) AS loans,
       sum(coalesce(balance, 0))::DECIMAL(28, 2) AS total_balance
FROM portfolio_build
GROUP BY ALL
