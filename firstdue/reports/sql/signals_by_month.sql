-- Holdings tested and flagged per signal and its own report month.
-- uses: fpd_result, spd_result, never_pay_result
WITH flags AS (
    SELECT 'fpd' AS signal, report_year, report_month, loan_id, customer_id, fpd AS flag
    FROM fpd_result
    UNION SELECT 'spd', report_year, report_month, loan_id, customer_id, spd FROM spd_result
    UNION SELECT 'never_pay', report_year, report_month, loan_id, customer_id, never_pay
    FROM never_pay_result
), months AS (
    SELECT signal, report_year, report_month, count(*) AS loans,
           count(*) FILTER (flag = 'Si') AS flagged_loans
    FROM flags
    WHERE report_year IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(flagged_loans) OVER (PARTITION BY signal, report_year ORDER BY report_month)::BIGINT
              AS flagged_year_to_date
FROM months
