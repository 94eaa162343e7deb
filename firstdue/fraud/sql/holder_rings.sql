-- Everyone that each linked customer can reach.
-- uses: customer_links, never_payers
WITH RECURSIVE reach(customer_id, member_id) AS (
    SELECT customer_id, customer_id FROM customer_links
    UNION
    SELECT r.customer_id, partner_id FROM reach r JOIN customer_links l ON l.customer_id = member_id
)
SELECT r.customer_id, min(member_id) AS ring_id, count(*) AS ring_size,
       count(never_payer) AS never_pay_members
FROM reach r
LEFT JOIN never_payers n ON n.customer_id = member_id
GROUP BY ALL
