-- Never pay results when any clear day after the first due date counts as a payment.
-- uses: never_pay_result, latest_state, conform_history, risk_classes
WITH payers AS (
    SELECT DISTINCT loan_id, customer_id, 1 AS paid
    FROM latest_state
    JOIN conform_history USING (loan_id, customer_id)
    WHERE obs_dpd = 0 AND obs_date > first_due AND obs_date <= last_obs_date
), retested AS (
    SELECT r.* REPLACE (
        coalesce(paid, 0) AS paid_in_window,
        if(paid IS NULL AND days_since_first_due::BIGINT - latest_dpd <= 15, 'Si', 'No')
            AS never_pay
    )
    FROM never_pay_result r
    LEFT JOIN payers USING (loan_id, customer_id)
)
SELECT r.* REPLACE (class_name AS risk_class)
FROM retested r
JOIN risk_classes ON facts IS NOT DISTINCT FROM (never_pay, dpd, latest_dpd)
