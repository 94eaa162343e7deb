-- One state per loan and month.
-- uses: portfolio_union
SELECT loan_id, month_start, snapshot_date, product, opened_date, dpd, balance,
       count(DISTINCT customer_id) OVER (PARTITION BY loan_id, month_start) AS holders,
       CASE WHEN dpd IS NULL OR dpd < 0 THEN 'unknown'
            WHEN dpd = 0 THEN 'current'
            WHEN dpd <= 30 THEN '1_30'
            WHEN dpd <= 60 THEN '31_60'
            WHEN dpd <= 90 THEN '61_90'
            ELSE 'over_90' END AS bucket
FROM (SELECT *, date_trunc('month', snapshot_date)::DATE AS month_start FROM portfolio_union)
WHERE loan_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id, month_start
    ORDER BY snapshot_date DESC, dpd DESC NULLS LAST, balance DESC NULLS LAST,
             product DESC NULLS LAST, opened_date DESC
)
