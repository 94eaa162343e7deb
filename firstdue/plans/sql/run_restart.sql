-- The row count of each of the 13 stored tables.
-- uses: default_mart
SELECT 'close_calendar' AS stage, count(*) AS row_count FROM close_calendar
UNION ALL SELECT 'product_mapping', count(*) FROM product_mapping
UNION ALL SELECT 'portfolio_build', count(*) FROM portfolio_build
UNION ALL SELECT 'fpd_at_close', count(*) FROM fpd_at_close
UNION ALL SELECT 'fpd_result', count(*) FROM fpd_result
UNION ALL SELECT 'spd_candidates', count(*) FROM spd_candidates
UNION ALL SELECT 'spd_evidence', count(*) FROM spd_evidence
UNION ALL SELECT 'spd_result', count(*) FROM spd_result
UNION ALL SELECT 'fpd_spd', count(*) FROM fpd_spd
UNION ALL SELECT 'latest_state', count(*) FROM latest_state
UNION ALL SELECT 'payment_evidence', count(*) FROM payment_evidence
UNION ALL SELECT 'never_pay_result', count(*) FROM never_pay_result
UNION ALL SELECT 'default_mart', count(*) FROM default_mart
