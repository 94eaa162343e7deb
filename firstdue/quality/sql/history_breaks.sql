-- Observed days after a gap, or with arrears that rose faster than time.
-- uses: daily_dpd
SELECT *, (obs_date - previous_date)::INT AS gap_days, gap_days > 31 AS is_gap,
       dpd::BIGINT - greatest(previous_dpd, 0) > gap_days AS is_jump
FROM (
    SELECT loan_id, customer_id, obs_date, dpd, lag(obs_date) OVER holding AS previous_date,
           lag(dpd) OVER holding AS previous_dpd
    FROM daily_dpd
    WINDOW holding AS (PARTITION BY loan_id, customer_id ORDER BY obs_date)
)
WHERE is_gap OR is_jump
