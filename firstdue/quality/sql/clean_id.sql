-- Each source's customer id texts and the numbers that they are read as.
-- uses: id_readings
WITH ids AS (
    SELECT 'finance_snapshots' AS source, customer_id AS raw_id FROM finance_snapshots
    UNION ALL SELECT 'card_snapshots', customer_id FROM card_snapshots
    UNION ALL SELECT 'retail_snapshots', customer_id FROM retail_snapshots
    UNION ALL SELECT 'delinquency_history', customer_id FROM delinquency_history
)
SELECT source, raw_id, plain_id, cleaned_id, count(*) AS row_count
FROM ids
LEFT JOIN id_readings USING (raw_id)
GROUP BY ALL
