-- Counts and rates of the three signals at four levels.
-- uses: default_mart
SELECT ['month_product', 'month', 'product', 'all'][grouping(report_year, product) + 1] AS level,
       report_year, report_month, product, count(*) AS loans,
       count(*) FILTER (fpd = 'Si') AS fpd_loans,
       count(*) FILTER (spd = 'Si') AS spd_loans,
       count(*) FILTER (never_pay = 'Si') AS never_pay_loans,
       fpd_loans / nullif(count(fpd), 0) AS fpd_rate,
       spd_loans / nullif(count(spd), 0) AS spd_rate,
       never_pay_loans / nullif(count(never_pay), 0) AS never_pay_rate
FROM default_mart
GROUP BY GROUPING SETS (
    (report_year, report_month, product), (report_year, report_month), (product), ()
)
