-- Cards whose reported and inferred first due dates are not the same known day.
-- uses: conform_cards, infer_first_due
SELECT DISTINCT loan_id, customer_id, source_first_due, first_due,
       CASE WHEN first_due IS NULL THEN 'not_inferred'
            WHEN source_first_due IS NULL THEN 'not_reported'
            ELSE 'differs' END AS kind,
       (first_due - source_first_due)::INT AS gap_days
FROM conform_cards
LEFT JOIN infer_first_due USING (loan_id, customer_id)
WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
  AND (first_due = source_first_due) IS NOT TRUE
