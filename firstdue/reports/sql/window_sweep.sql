-- The mart's default counts, worked out anew for each window length.
-- uses: fpd_at_close, conform_history
WITH lengths AS (
    SELECT unnest([0, 7, 15, 30, 45, 60]) AS window_days
), snapshots AS (
    SELECT *, unnest((SELECT list(window_days) FROM lengths)) AS window_days FROM fpd_at_close
), first_evidence AS (
    SELECT window_days, loan_id, h.customer_id, min(obs_dpd) AS min_dpd
    FROM conform_history h
    JOIN snapshots USING (loan_id)
    WHERE obs_dpd > 0 AND obs_date BETWEEN first_due AND first_due + window_days
    GROUP BY ALL
), second_evidence AS (
    SELECT DISTINCT window_days, loan_id, customer_id, true AS late
    FROM conform_history
    JOIN snapshots USING (loan_id, customer_id)
    WHERE obs_dpd > 0 AND obs_date BETWEEN second_due AND second_due + window_days
), marts AS (
    SELECT window_days, coalesce(dpd > 0, false) OR min_dpd IS NOT NULL AS on_first,
           late AND product IS NOT NULL AS on_second
    FROM snapshots
    LEFT JOIN first_evidence USING (window_days, loan_id, customer_id)
    LEFT JOIN second_evidence USING (window_days, loan_id, customer_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY window_days, loan_id, customer_id
        ORDER BY close_date, product DESC NULLS LAST, amount DESC NULLS LAST,
                 balance DESC NULLS LAST, if(dpd > 0, dpd, coalesce(min_dpd, dpd)) DESC NULLS LAST
    )
)
SELECT window_days, count(on_first) AS loans, count(*) FILTER (on_first) AS fpd_loans,
       count(*) FILTER (on_second) AS spd_loans,
       count(*) FILTER (on_first AND on_second) AS both_loans
FROM lengths
LEFT JOIN marts USING (window_days)
GROUP BY ALL
