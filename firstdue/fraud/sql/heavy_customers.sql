-- Customers with more than 0.1% of all late observations.
-- uses: conform_history
SELECT customer_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM conform_history
WHERE obs_dpd > 0 AND customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY estimated_rows * 1000 > total_rows
