-- Every candidate with its second payment flag and audit trail.
-- uses: spd_candidates, spd_evidence
SELECT c.* EXCLUDE (source_first_due), coalesce(e.spd_in_window, 0) AS spd_in_window,
       if(e.spd_in_window = 1, 'Si', 'No') AS spd, spd_first_date, spd_dpd,
       year(c.second_due)::INT AS report_year, month(c.second_due)::INT AS report_month
FROM spd_candidates c
LEFT JOIN spd_evidence e USING (loan_id, customer_id)
