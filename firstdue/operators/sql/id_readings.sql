-- Every customer id text of any input, read as it stands and with its noise removed.
WITH spellings AS (
    SELECT customer_id AS raw_id FROM finance_snapshots
    UNION SELECT customer_id FROM card_snapshots
    UNION SELECT customer_id FROM retail_snapshots
    UNION SELECT customer_id FROM delinquency_history
    UNION SELECT customer_id_new FROM delinquency_history
), patterned AS (
    SELECT raw_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$' AS pattern FROM spellings
)
SELECT raw_id,
       try_cast(regexp_extract(raw_id, pattern, 1) AS BIGINT) AS plain_id,
       try_cast(regexp_extract(replace(raw_id, 'á', ''), pattern, 1) AS BIGINT) AS cleaned_id
FROM patterned
