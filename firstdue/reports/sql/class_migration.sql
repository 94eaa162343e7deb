-- Holdings per risk class in the earlier and in the current mart.
-- uses: mart_replay, default_mart
WITH moves AS (
    SELECT if(o.row_rank IS NULL, 'absent', coalesce(o.risk_class, 'unclassified')) AS old_class,
           if(n.row_rank IS NULL, 'absent', coalesce(n.risk_class, 'unclassified')) AS new_class,
           count(*) AS loans
    FROM mart_replay o
    FULL JOIN default_mart n USING (loan_id, customer_id)
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY old_class) AS share FROM moves
