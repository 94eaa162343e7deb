-- The last observed day of each holding in scope, per product.
-- uses: conform_history
SELECT loan_id, customer_id, product, max(obs_date) AS last_obs_date
FROM conform_history
WHERE opened_date >= DATE '2023-01-01'
GROUP BY ALL
