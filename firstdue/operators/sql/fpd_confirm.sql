-- Each snapshot's first payment flag before and after the evidence of its window.
-- uses: fpd_at_close, fpd_evidence
SELECT loan_id, customer_id, close_date, s.first_due, dpd, s.fpd AS fpd_at_close,
       coalesce(e.fpd_in_window, 0) AS fpd_in_window,
       if(e.fpd_in_window = 1, 'Si', s.fpd) AS fpd,
       if(e.fpd_in_window = 1 AND s.fpd = 'No', min_dpd, dpd) AS fpd_dpd
FROM fpd_at_close s
LEFT JOIN fpd_evidence e USING (loan_id, customer_id)
