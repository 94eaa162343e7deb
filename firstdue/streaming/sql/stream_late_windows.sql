-- Late observations per product in each 28-day window that starts on a Monday.
-- uses: product_mapping
WITH placed AS (
    SELECT date_trunc('week', obs_date)::DATE - unnest([0, 7, 14, 21]) AS window_start,
           upper(trim(product, ' ')) AS label, obs_dpd
    FROM delinquency_history
    WHERE obs_date IS NOT NULL AND obs_dpd IS NOT NULL
)
SELECT window_start, if(label = 'TARJETA DE CREDITO', label, m.family) AS product,
       count(*) AS row_count, count(*) FILTER (obs_dpd > 0) AS past_due_rows,
       count(*) FILTER (obs_dpd > 0) / count(*) AS past_due_share, max(obs_dpd) AS max_dpd
FROM placed
LEFT JOIN product_mapping m ON m.alias = label
GROUP BY ALL
