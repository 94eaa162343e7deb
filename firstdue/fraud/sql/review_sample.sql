-- The 25 smallest tickets of each year and risk class.
-- uses: default_mart
SELECT loan_id, customer_id, report_year, risk_class,
       sha256(loan_id || ':' || customer_id) AS ticket,
       count(*) OVER (PARTITION BY report_year, risk_class) AS stratum_size,
       stratum_size / least(stratum_size, 25) AS weight
FROM default_mart
WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report_year, risk_class ORDER BY ticket) <= 25
