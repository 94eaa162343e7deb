-- The snapshots that take the second payment test.
-- uses: fpd_at_close
SELECT close_date AS snapshot_date, customer_id, loan_id, product, amount, balance, dpd,
       opened_date, source_first_due, first_due, second_due
FROM fpd_at_close
