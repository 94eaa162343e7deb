-- Holdings opened while the latest observation of another of the customer's loans was late.
-- uses: openings, daily_dpd, default_mart
WITH others AS (
    SELECT o.loan_id, o.customer_id, opened_date, max(obs_date) AS seen,
           arg_max(dpd, obs_date) AS dpd
    FROM openings o
    JOIN daily_dpd d
      ON d.customer_id = o.customer_id AND d.loan_id <> o.loan_id AND obs_date < opened_date
    GROUP BY o.loan_id, o.customer_id, opened_date, d.loan_id
)
SELECT late.*, fpd, never_pay
FROM (
    SELECT loan_id, customer_id, opened_date, count(*) AS late_loans
    FROM others
    WHERE dpd > 0 AND opened_date - seen <= 31
    GROUP BY ALL
) late
LEFT JOIN default_mart USING (loan_id, customer_id)
