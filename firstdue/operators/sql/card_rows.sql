-- Every row of the card feed, with its id cleaned and its times of day dropped.
-- uses: id_readings
SELECT snapshot_date::DATE AS snapshot_date, cleaned_id AS customer_id, loan_id, balance, dpd,
       opened_date::DATE AS opened_date, source_first_due, source_first_due + 30 AS second_due,
       'TARJETA DE CREDITO' AS product, amount
FROM card_snapshots c
LEFT JOIN id_readings ON raw_id = c.customer_id
