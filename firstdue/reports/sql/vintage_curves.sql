-- The share of each vintage that has ever been over 30 days late, by age in months.
-- uses: monthly_book
WITH loans AS (
    SELECT date_trunc('month', min(opened_date))::DATE AS vintage,
           min(month_start) FILTER (dpd > 30) AS bad_month,
           (SELECT max(month_start) FROM monthly_book) AS latest_month
    FROM monthly_book
    GROUP BY loan_id
), aged AS (
    SELECT *, unnest(generate_series(0, date_diff('month', vintage, latest_month)))::INT AS age
    FROM loans
)
SELECT vintage, age, count(*) AS loans,
       count(*) FILTER (date_diff('month', vintage, bad_month) <= age) AS bad_loans,
       bad_loans / count(*) AS bad_rate
FROM aged
GROUP BY vintage, age
