-- Loans with several mart rows.
-- uses: default_mart
SELECT loan_id, count(*) AS items FROM default_mart GROUP BY ALL HAVING count(*) > 1
