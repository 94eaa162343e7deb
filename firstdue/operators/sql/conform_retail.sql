-- Retail snapshots of loans in scope, at the closes.
-- uses: retail_rows, close_calendar
SELECT * FROM retail_rows
WHERE snapshot_date IN (FROM close_calendar) AND opened_date >= DATE '2023-01-01'
