-- Flagged cards at 90% of their limit within 90 days of opening.
-- uses: default_mart, conform_cards
SELECT loan_id, customer_id, m.opened_date,
       min(snapshot_date) FILTER (c.balance >= c.amount::DECIMAL(28, 2) * 0.9) AS first_maxed_date,
       max(c.balance / c.amount) AS peak_usage, fpd, spd, never_pay
FROM default_mart m
JOIN conform_cards c USING (loan_id, customer_id)
WHERE m.product = 'TARJETA DE CREDITO' AND 'Si' IN (fpd, spd, never_pay) AND c.amount > 0
  AND snapshot_date BETWEEN m.opened_date AND m.opened_date + 90
GROUP BY ALL
HAVING first_maxed_date IS NOT NULL
