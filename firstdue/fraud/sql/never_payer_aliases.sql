-- Numbers without a never-paid loan that any renumberings connect with a number that has one.
-- uses: id_readings, never_payers
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([a.cleaned_id, b.cleaned_id]) AS one,
                    unnest([b.cleaned_id, a.cleaned_id]) AS other
    FROM delinquency_history
    JOIN id_readings a ON a.raw_id = customer_id
    JOIN id_readings b ON b.raw_id = customer_id_new
    WHERE a.cleaned_id <> b.cleaned_id
), reachable(customer_id, reached) AS (
    SELECT one, one FROM links
    UNION SELECT customer_id, other FROM reachable JOIN links ON reached = one
)
SELECT customer_id, min(reached) AS person_id,
       min(reached) FILTER (reached IN (SELECT customer_id FROM never_payers)) AS never_payer_id
FROM reachable
GROUP BY customer_id
HAVING never_payer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM never_payers)
