-- Each renumbered customer's chain of successors, walked until it ends or repeats.
-- uses: id_readings
WITH RECURSIVE successors AS (
    SELECT o.cleaned_id AS customer_id, n.cleaned_id AS successor_id
    FROM delinquency_history h
    JOIN id_readings o ON o.raw_id = h.customer_id
    JOIN id_readings n ON n.raw_id = h.customer_id_new
    WHERE o.cleaned_id <> n.cleaned_id AND obs_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY o.cleaned_id ORDER BY obs_date DESC, n.cleaned_id DESC
    )
), visited(customer_id, reached_id) AS (
    FROM successors
    UNION
    SELECT v.customer_id, successor_id
    FROM visited v
    JOIN successors s ON s.customer_id = reached_id
), chains AS (
    SELECT customer_id, count(*)::INT AS steps,
           max(reached_id) FILTER (reached_id NOT IN (SELECT customer_id FROM successors))
               AS final_id
    FROM visited
    GROUP BY customer_id
)
SELECT customer_id, successor_id, final_id, if(final_id IS NULL, NULL, steps) AS hops,
       final_id IS NULL AS in_loop
FROM successors
JOIN chains USING (customer_id)
