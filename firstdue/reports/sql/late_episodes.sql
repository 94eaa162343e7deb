-- Runs of late days: those that share the same next day without arrears.
-- uses: daily_dpd
WITH episodes AS (
    SELECT late.loan_id, late.customer_id, min(late.obs_date) AS start_date,
           max(late.obs_date) AS end_date, count(*) AS observed_days, max(late.dpd) AS max_dpd,
           cure.obs_date AS cure_date
    FROM (FROM daily_dpd WHERE dpd > 0) late
    ASOF LEFT JOIN (FROM daily_dpd WHERE dpd <= 0) cure
      ON late.loan_id = cure.loan_id AND late.customer_id = cure.customer_id
     AND late.obs_date < cure.obs_date
    GROUP BY ALL
)
SELECT loan_id, customer_id,
       row_number() OVER (PARTITION BY loan_id, customer_id ORDER BY start_date)::INT AS episode,
       * EXCLUDE (loan_id, customer_id)
FROM episodes
