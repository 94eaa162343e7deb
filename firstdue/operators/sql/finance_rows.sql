-- Every row of the consumer-finance feed, with its id and packed date read.
-- uses: id_readings
SELECT snapshot_date, plain_id AS customer_id, loan_id, balance, dpd, opened_date,
       due AS source_first_due, due + 30 AS second_due, 'FINANCOMER' AS product, amount
FROM (
    SELECT *, CASE WHEN source_first_due BETWEEN 10000000 AND 99999999
                   THEN try_strptime(source_first_due::VARCHAR, '%Y%m%d')::DATE END AS due
    FROM finance_snapshots
) f
LEFT JOIN id_readings ON raw_id = f.customer_id
