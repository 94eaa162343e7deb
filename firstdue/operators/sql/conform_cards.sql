-- Card snapshots of accounts in scope, at the closes.
-- uses: card_rows, close_calendar
SELECT * FROM card_rows
WHERE snapshot_date IN (FROM close_calendar) AND opened_date >= DATE '2023-01-01'
