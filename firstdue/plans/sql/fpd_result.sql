-- One row per holding, from its earliest close, with its final first payment flag.
-- uses: fpd_at_close, fpd_evidence
SELECT 1 AS row_rank, close_date, customer_id, loan_id, product, amount, balance,
       if(e.fpd_in_window = 1 AND s.fpd = 'No', min_dpd, dpd) AS fpd_dpd,
       opened_date, s.first_due, second_due, coalesce(e.fpd_in_window, 0) AS fpd_in_window,
       if(e.fpd_in_window = 1, 'Si', s.fpd) AS fpd,
       year(s.first_due)::INT AS report_year, month(s.first_due)::INT AS report_month
FROM fpd_at_close s
LEFT JOIN fpd_evidence e USING (loan_id, customer_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id, customer_id
    ORDER BY close_date, product DESC NULLS LAST, amount DESC NULLS LAST, balance DESC NULLS LAST,
             fpd_dpd DESC NULLS LAST, opened_date DESC, s.first_due DESC, second_due DESC NULLS LAST
)
