-- The latest month's loans, carried forward month by month with the roll rates.
-- uses: monthly_book, roll_rates
WITH RECURSIVE spread(product, bucket, loans, horizon, state, chance) AS (
    SELECT product, bucket, count(*), 0, bucket, 1::DOUBLE
    FROM monthly_book
    WHERE month_start = (SELECT max(month_start) FROM monthly_book)
    GROUP BY product, bucket
    UNION ALL
    SELECT s.product, bucket, loans, horizon + 1, coalesce(to_bucket, state),
           sum(chance * coalesce(roll_rate, 1))
    FROM spread s
    LEFT JOIN (FROM roll_rates WHERE from_bucket <> 'over_90') r
      ON r.product IS NOT DISTINCT FROM s.product AND from_bucket = state
    WHERE horizon < 12
    GROUP BY ALL
)
SELECT product, bucket, horizon, loans, sum(if(state = 'over_90', chance, 0)) AS probability,
       loans * probability AS expected_loans
FROM spread
WHERE horizon > 0
GROUP BY product, bucket, horizon, loans
