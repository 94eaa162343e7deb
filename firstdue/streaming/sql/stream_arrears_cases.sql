-- Each customer's late observations, split wherever more than 31 days lie between two.
-- uses: conform_history
WITH marked AS (
    SELECT customer_id, obs_date, obs_dpd,
           obs_date - lag(obs_date) OVER (PARTITION BY customer_id ORDER BY obs_date) AS gap
    FROM conform_history
    WHERE obs_dpd > 0 AND customer_id IS NOT NULL AND obs_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 31) OVER (PARTITION BY customer_id ORDER BY obs_date) AS number
    FROM marked
)
SELECT customer_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS row_count,
       max(obs_dpd) AS max_dpd
FROM numbered
GROUP BY customer_id, number
