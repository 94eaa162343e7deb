-- The worst arrears in each of the first four periods, for holdings observed in all of them.
-- uses: default_mart, daily_dpd
SELECT loan_id, customer_id,
       max(arrears) FILTER (age BETWEEN 0 AND 29) AS dpd_1,
       max(arrears) FILTER (age BETWEEN 30 AND 59) AS dpd_2,
       max(arrears) FILTER (age BETWEEN 60 AND 89) AS dpd_3,
       max(arrears) FILTER (age BETWEEN 90 AND 119) AS dpd_4
FROM (
    SELECT loan_id, customer_id, obs_date - first_due AS age,
           least(greatest(dpd, 0), 120) AS arrears
    FROM default_mart
    JOIN daily_dpd USING (loan_id, customer_id)
)
GROUP BY ALL
HAVING dpd_1 + dpd_2 + dpd_3 + dpd_4 IS NOT NULL
