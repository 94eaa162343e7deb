-- The Kaplan-Meier curve of first payment defaulters' time in arrears, per product.
-- uses: default_mart, late_episodes
WITH cases AS (
    SELECT product, cure_date IS NOT NULL AS is_cured,
           (coalesce(cure_date, end_date) - start_date)::INT AS duration_days
    FROM default_mart
    JOIN late_episodes USING (loan_id, customer_id)
    WHERE fpd = 'Si' AND end_date >= first_due
    QUALIFY 1 = row_number() OVER (PARTITION BY loan_id, customer_id ORDER BY episode)
), cures AS (
    SELECT product, duration_days,
           (SELECT count(*) FROM cases o
            WHERE o.product IS NOT DISTINCT FROM c.product AND o.duration_days >= c.duration_days)
               AS at_risk,
           count(*) AS cured
    FROM cases c
    WHERE is_cured
    GROUP BY product, duration_days
)
SELECT *, product(1 - cured / at_risk) OVER (PARTITION BY product ORDER BY duration_days)
              AS still_late
FROM cures
