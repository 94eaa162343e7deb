-- Failing rows per source and rule.
-- uses: finance_rows, card_rows, retail_rows, conform_history
WITH delivered AS (
    SELECT 'finance_snapshots' AS source, * FROM finance_rows
    UNION ALL BY NAME SELECT 'card_snapshots' AS source, * FROM card_rows
    UNION ALL BY NAME SELECT 'retail_snapshots' AS source, * FROM retail_rows
    UNION ALL BY NAME
    SELECT 'delinquency_history' AS source, * RENAME (obs_date AS snapshot_date, obs_dpd AS dpd)
    FROM conform_history
), checked AS (
    SELECT source, list_distinct([
        if(snapshot_date IS NULL, 'no_date', NULL),
        if(loan_id IS NULL, 'no_loan', NULL),
        if(customer_id IS NULL, 'bad_customer', NULL),
        if(dpd >= 0, NULL, 'bad_dpd'),
        if(opened_date IS NULL, 'no_opened', NULL),
        if(source <> 'delinquency_history'
           AND (source_first_due IS NULL OR source_first_due < opened_date), 'bad_first_due', NULL),
        if(source = 'retail_snapshots' AND product IS NULL, 'no_family', NULL)
    ]) AS failed
    FROM delivered
), rules AS (
    SELECT source,
           unnest(['no_date', 'no_loan', 'bad_customer', 'bad_dpd', 'no_opened', 'any'] || own)
               AS rule
    FROM (VALUES
        ('finance_snapshots', ['bad_first_due']),
        ('card_snapshots', ['bad_first_due']),
        ('retail_snapshots', ['bad_first_due', 'no_family']),
        ('delinquency_history', [])
    ) AS sources(source, own)
)
SELECT source, rule,
       count(*) FILTER (list_contains(failed, rule) OR (rule = 'any' AND len(failed) > 0))
           AS failed_rows,
       count(failed) AS row_count
FROM rules
LEFT JOIN checked USING (source)
GROUP BY ALL
