-- One row per holding, from its latest snapshot, with its never pay flag and risk class.
-- uses: never_pay_flag, risk_classes
SELECT 1 AS row_rank, f.*, class_name AS risk_class,
       year(first_due)::INT AS report_year, month(first_due)::INT AS report_month
FROM never_pay_flag f
JOIN risk_classes ON facts IS NOT DISTINCT FROM (never_pay, dpd, latest_dpd)
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id, customer_id
    ORDER BY snapshot_date DESC, last_obs_date DESC, product DESC NULLS LAST,
             amount DESC NULLS LAST, balance DESC NULLS LAST, dpd DESC NULLS LAST,
             opened_date DESC, source_first_due DESC NULLS LAST, first_due DESC NULLS LAST,
             latest_dpd DESC NULLS LAST, loan_status DESC NULLS LAST
)
