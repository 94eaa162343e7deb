-- The shortest walk from a never-payer to each customer. None is longer than its ring is large.
-- uses: customer_links, never_payers, holder_rings
WITH RECURSIVE walks(customer_id, hops, nearest_id) AS (
    SELECT customer_id, 0, customer_id FROM never_payers
    UNION
    SELECT partner_id, hops + 1, nearest_id
    FROM walks
    JOIN customer_links USING (customer_id)
    JOIN holder_rings USING (customer_id)
    WHERE hops < ring_size
)
FROM walks
QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY hops, nearest_id)
