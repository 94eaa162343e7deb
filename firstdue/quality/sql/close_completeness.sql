-- Rows, loans, new loans and missing loans per feed and close.
-- uses: conform_finance, conform_cards, conform_retail, close_calendar
WITH delivered AS (
    SELECT 'finance' AS feed, loan_id, snapshot_date FROM conform_finance
    UNION ALL SELECT 'cards', loan_id, snapshot_date FROM conform_cards
    UNION ALL SELECT 'retail', loan_id, snapshot_date FROM conform_retail
), lives AS (
    SELECT feed, list(snapshot_date) AS seen
    FROM delivered
    WHERE loan_id IS NOT NULL
    GROUP BY feed, loan_id
), due AS (
    SELECT unnest(['finance', 'cards', 'retail']) AS source, close_date FROM close_calendar
)
SELECT source, close_date,
       (SELECT count(*) FROM delivered d WHERE d.feed = source AND snapshot_date = close_date)
           AS row_count,
       count(*) FILTER (list_contains(seen, close_date)) AS loans,
       count(*) FILTER (list_min(seen) = close_date) AS new_loans,
       count(*) FILTER (list_min(seen) < close_date AND close_date < list_max(seen)
                        AND NOT list_contains(seen, close_date)) AS missing_loans
FROM due
LEFT JOIN lives ON feed = source
GROUP BY source, close_date
