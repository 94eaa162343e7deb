-- Precision and recall of eight signals against the loans that were written off.
-- uses: default_mart, conform_history, customer_watchlist, holder_rings, loan_stacking
-- uses: opened_while_late, card_bust_out
WITH held AS (
    SELECT *, loan_id IN (SELECT loan_id FROM conform_history WHERE loan_status = 'CASTIGADO') AS lost
    FROM default_mart WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
), marks AS (
    SELECT report_year, lost,
           unnest(['fpd', 'spd', 'never_pay', 'customer_watchlist', 'holder_rings', 'loan_stacking',
                   'opened_while_late', 'card_bust_out']) AS signal,
           unnest([fpd = 'Si', spd = 'Si', never_pay = 'Si',
                   customer_id IN (SELECT customer_id FROM customer_watchlist),
                   customer_id IN (SELECT customer_id FROM holder_rings WHERE never_pay_members > 0),
                   [loan_id, customer_id] IN (SELECT [loan_id, customer_id] FROM loan_stacking),
                   [loan_id, customer_id] IN (SELECT [loan_id, customer_id] FROM opened_while_late),
                   [loan_id, customer_id] IN (SELECT [loan_id, customer_id] FROM card_bust_out)])
               AS marked
    FROM held
)
SELECT report_year, signal, count(*) AS loans, count(*) FILTER (lost) AS lost_loans,
       count(*) FILTER (marked) AS marked_loans, count(*) FILTER (lost AND marked) AS hits,
       hits / nullif(marked_loans, 0) AS precision_rate, hits / nullif(lost_loans, 0) AS recall_rate
FROM marks
GROUP BY report_year, signal
