-- Loans that more than one feed reports at the same close.
-- uses: conform_finance, conform_cards, conform_retail
WITH reported(loan_id, snapshot_date, balance) AS (
    SELECT loan_id, snapshot_date, max(balance) FROM conform_finance GROUP BY ALL
    UNION ALL SELECT loan_id, snapshot_date, max(balance) FROM conform_cards GROUP BY ALL
    UNION ALL SELECT loan_id, snapshot_date, max(balance) FROM conform_retail GROUP BY ALL
)
SELECT loan_id, snapshot_date, count(*) AS feeds,
       (sum(coalesce(balance, 0)) - max(coalesce(balance, 0)))::DECIMAL(28, 2) AS excess_balance
FROM reported
WHERE loan_id IS NOT NULL
GROUP BY ALL
HAVING feeds > 1
