-- Each product's monthly first payment default rate against its six preceding months.
-- uses: default_mart
WITH months AS (
    SELECT product, report_year, report_month, make_date(report_year, report_month, 1) AS first_day,
           count(*) AS loans, count(*) FILTER (fpd = 'Si') AS fpd_loans
    FROM default_mart
    GROUP BY ALL
)
SELECT m.product, m.report_year, m.report_month, m.loans, m.fpd_loans,
       m.fpd_loans / m.loans AS fpd_rate, sum(b.fpd_loans) / sum(b.loans) AS baseline_rate,
       (m.fpd_loans >= 5 AND 2 * m.fpd_loans * sum(b.loans) >= 3 * sum(b.fpd_loans) * m.loans)
           IS TRUE AS spike
FROM months m
LEFT JOIN months b
  ON b.product IS NOT DISTINCT FROM m.product
 AND date_diff('month', b.first_day, m.first_day) BETWEEN 1 AND 6
GROUP BY m.product, m.report_year, m.report_month, m.loans, m.fpd_loans
