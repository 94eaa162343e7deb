-- Every month screened twice in full, with and without the history that was loaded late.
-- uses: close_calendar, portfolio_union, id_readings
WITH months AS (
    SELECT max(close_date) AS run_date FROM close_calendar GROUP BY date_trunc('month', close_date)
), runs AS (
    SELECT unnest([{run_date: run_date, early: true}, {run_date: run_date, early: false}]) AS run
    FROM months
), seen AS (
    SELECT run, loan_id, a.cleaned_id AS customer_id, obs_date, obs_dpd, next_due, opened_date,
           if(product = 'TARJETA DE CREDITO', b.cleaned_id, b.plain_id) AS new_id,
           regexp_replace(upper(trim(product, ' ')), '^PRESTAMO DE AUTO/MOTO$', 'PRESTAMO AUTO') AS label
    FROM delinquency_history h
    LEFT JOIN id_readings a ON a.raw_id = h.customer_id
    LEFT JOIN id_readings b ON b.raw_id = h.customer_id_new
    JOIN runs ON obs_date <= run.run_date
    WHERE NOT run.early OR loaded_at IS NULL OR loaded_at::DATE <= run.run_date + 1
), inferred AS (
    SELECT run, loan_id, new_id AS customer_id, min(next_due) AS due FROM seen
    WHERE year(obs_date) >= year(run.run_date) - 2 GROUP BY 1, 2, 3
), book AS (
    SELECT s.*, if(product = 'TARJETA DE CREDITO', due, source_first_due) AS first_due
    FROM (FROM portfolio_union JOIN runs ON snapshot_date <= run.run_date) s
    LEFT JOIN inferred USING (run, loan_id, customer_id)
), due_month AS (
    FROM book WHERE date_trunc('month', snapshot_date) = date_trunc('month', first_due)
), late AS (
    SELECT run, loan_id, h.customer_id,
           min(obs_dpd) FILTER (obs_date - first_due BETWEEN 0 AND 30) AS first_dpd,
           bool_or(h.customer_id = s.customer_id AND obs_date - second_due BETWEEN 0 AND 30) AS again
    FROM seen h JOIN due_month s USING (run, loan_id) WHERE obs_dpd > 0 GROUP BY 1, 2, 3
), states AS (
    FROM book JOIN (
        SELECT run, loan_id, customer_id, max(obs_date) AS last_day FROM seen
        WHERE opened_date >= DATE '2023-01-01' GROUP BY run, loan_id, customer_id, label
    ) USING (run, loan_id, customer_id)
), payments AS (
    SELECT s.run, s.loan_id, s.customer_id, bool_and(obs_dpd IS NOT DISTINCT FROM 0) AS paid
    FROM (SELECT DISTINCT run, loan_id, customer_id, first_due, last_day FROM states) s
    LEFT JOIN seen h ON h.run = s.run AND h.loan_id = s.loan_id AND h.customer_id = s.customer_id
                    AND obs_date BETWEEN first_due AND last_day
    GROUP BY 1, 2, 3
), flags AS (
    SELECT run, 'fpd' AS signal, loan_id, customer_id, first_due AS due, shown > 0 AS flagged
    FROM (SELECT *, if(dpd > 0, dpd, coalesce(first_dpd, dpd)) AS shown
          FROM due_month LEFT JOIN late USING (run, loan_id, customer_id))
    QUALIFY 1 = row_number() OVER (PARTITION BY run, loan_id, customer_id ORDER BY snapshot_date,
        product DESC NULLS LAST, amount DESC NULLS LAST, balance DESC NULLS LAST, shown DESC NULLS LAST)
    UNION ALL
    SELECT run, 'spd', loan_id, customer_id, second_due, again
    FROM due_month LEFT JOIN late USING (run, loan_id, customer_id)
    UNION ALL
    SELECT run, 'never_pay', loan_id, customer_id, first_due,
           NOT paid AND last_day - first_due - obs_dpd <= 15
    FROM states s JOIN payments USING (run, loan_id, customer_id)
    JOIN seen USING (run, loan_id, customer_id) WHERE obs_date = last_day
    QUALIFY 1 = row_number() OVER (PARTITION BY run, loan_id, customer_id ORDER BY snapshot_date DESC,
        last_day DESC, product DESC NULLS LAST, amount DESC NULLS LAST, balance DESC NULLS LAST,
        dpd DESC NULLS LAST, s.opened_date DESC, source_first_due DESC NULLS LAST,
        obs_dpd DESC NULLS LAST)
), pairs AS (
    SELECT run.run_date, signal, count(*) FILTER (flagged AND run.early) > 0 AS at_first,
           count(*) FILTER (flagged AND NOT run.early) > 0 AS later
    FROM flags WHERE date_trunc('month', due) = date_trunc('month', run.run_date)
    GROUP BY run.run_date, signal, loan_id, customer_id
)
SELECT run_date, signal, count(later) AS loans, count(*) FILTER (at_first) AS first_flagged,
       count(*) FILTER (later) AS later_flagged, count(*) FILTER (later AND NOT at_first) AS raised,
       count(*) FILTER (at_first AND NOT later) AS cleared
FROM (SELECT run_date, unnest(['fpd', 'spd', 'never_pay']) AS signal FROM months)
LEFT JOIN pairs USING (run_date, signal)
GROUP BY run_date, signal
