-- Each first payment row once per matching second payment row, or once alone.
-- uses: fpd_result, spd_result
SELECT f.* EXCLUDE (fpd_in_window, report_year, report_month), spd
FROM fpd_result f
LEFT JOIN spd_result USING (loan_id, customer_id, product)
