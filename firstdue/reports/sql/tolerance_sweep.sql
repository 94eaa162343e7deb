-- Holdings and balance per risk class for each tolerance.
-- uses: never_pay_result, risk_classes
WITH retested AS (
    SELECT *, if(paid_in_window = 0 AND days_since_first_due::BIGINT - latest_dpd <= tolerance_days,
                 'Si', 'No') AS flag
    FROM (SELECT *, unnest([0, 5, 10, 15, 20, 30]) AS tolerance_days FROM never_pay_result)
)
SELECT tolerance_days, class_name AS risk_class, count(*) AS loans,
       sum(coalesce(balance, 0))::DECIMAL(28, 2) AS total_balance
FROM retested
JOIN risk_classes ON facts IS NOT DISTINCT FROM (flag, dpd, latest_dpd)
GROUP BY tolerance_days, class_name
