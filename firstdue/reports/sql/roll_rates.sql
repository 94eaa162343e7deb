-- Moves between buckets from one month to the next, per product.
-- uses: monthly_book, close_calendar
WITH moves AS (
    SELECT a.product, a.bucket AS from_bucket, coalesce(b.bucket, 'gone') AS to_bucket,
           count(*) AS moves
    FROM monthly_book a
    LEFT JOIN monthly_book b
      ON b.loan_id = a.loan_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
    WHERE a.month_start + INTERVAL 1 MONTH
          IN (SELECT date_trunc('month', close_date) FROM close_calendar)
    GROUP BY ALL
)
SELECT *, m.moves / sum(m.moves) OVER (PARTITION BY product, from_bucket) AS roll_rate FROM moves m
