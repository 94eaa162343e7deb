-- Loans and balance per month, product and bucket.
-- uses: monthly_book
SELECT *, total_balance / nullif(sum(total_balance) OVER (PARTITION BY month_start, product), 0)
              AS balance_share
FROM (
    SELECT month_start, product, bucket, count(*) AS loans,
           sum(coalesce(balance, 0))::DECIMAL(28, 2) AS total_balance
    FROM monthly_book
    GROUP BY ALL
)
