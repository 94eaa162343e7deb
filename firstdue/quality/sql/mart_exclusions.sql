-- The holdings of any feed row that are not in the mart, and why.
-- uses: finance_rows, card_rows, retail_rows, portfolio_build, close_calendar, default_mart
WITH delivered AS (
    SELECT loan_id, customer_id, max(opened_date) AS last_opened
    FROM (FROM finance_rows UNION ALL FROM card_rows UNION ALL FROM retail_rows)
    GROUP BY ALL
), screened AS (
    SELECT (loan_id, customer_id) AS holding, min(first_due) AS first_due, count(*) AS snapshots
    FROM portfolio_build
    GROUP BY ALL
)
SELECT loan_id, customer_id,
       CASE WHEN last_opened IS NULL OR last_opened < DATE '2023-01-01' THEN 'opened_out_of_scope'
            WHEN snapshots IS NULL THEN 'no_close'
            WHEN first_due IS NULL THEN 'no_first_due'
            WHEN first_due > (SELECT max(close_date) FROM close_calendar) THEN 'not_due_yet'
            ELSE 'no_close_in_due_month' END AS reason,
       first_due
FROM delivered
LEFT JOIN screened ON holding IS NOT DISTINCT FROM (loan_id, customer_id)
ANTI JOIN (SELECT (loan_id, customer_id) AS listed FROM default_mart)
  ON listed IS NOT DISTINCT FROM (loan_id, customer_id)
