-- The distinct closes from the first one through the run date.
SELECT DISTINCT close_date
FROM reporting_calendar
WHERE flag IN ('BPP', 'NPP') AND close_date BETWEEN DATE '2023-01-31' AND $run_date
