-- What merging the current mart into the earlier one does to each holding.
-- uses: mart_replay, default_mart
WITH pairs AS (
    SELECT if(n.row_rank IS NULL, o, n) AS kept,
           CASE WHEN o.row_rank IS NULL THEN 'insert'
                WHEN n.row_rank IS NULL THEN 'delete'
                WHEN o IS DISTINCT FROM n THEN 'update'
                ELSE 'keep' END AS action
    FROM mart_replay o
    FULL JOIN default_mart n
      ON o.loan_id IS NOT DISTINCT FROM n.loan_id
     AND o.customer_id IS NOT DISTINCT FROM n.customer_id
)
SELECT kept.loan_id, kept.customer_id, action, kept.fpd, kept.spd, kept.never_pay,
       kept.risk_class, kept.latest_dpd
FROM pairs
