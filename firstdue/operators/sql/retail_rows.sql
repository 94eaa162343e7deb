-- Every row of the retail feed, with its id cleaned and its product's family.
-- uses: id_readings, product_mapping
SELECT snapshot_date, cleaned_id AS customer_id, loan_id, balance, dpd, opened_date,
       source_first_due, source_first_due + 30 AS second_due, m.family AS product, amount
FROM retail_snapshots r
LEFT JOIN id_readings ON raw_id = r.customer_id
LEFT JOIN product_mapping m ON m.alias = upper(trim(r.product, ' '))
