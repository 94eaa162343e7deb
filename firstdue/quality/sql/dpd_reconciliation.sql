-- How the snapshots' arrears compare with the history's, per close and product.
-- uses: portfolio_build, daily_dpd
SELECT snapshot_date, product, count(*) AS row_count,
       count(*) FILTER (p.dpd IS NULL OR d.dpd IS NULL) AS unchecked_rows,
       count(*) FILTER (p.dpd = d.dpd) AS equal_rows,
       count(*) FILTER (p.dpd <> d.dpd) AS different_rows,
       count(*) FILTER ((p.dpd > 0 AND d.dpd <= 0) OR (p.dpd <= 0 AND d.dpd > 0)) AS flipped_rows
FROM portfolio_build p
LEFT JOIN daily_dpd d
  ON d.loan_id = p.loan_id AND d.customer_id = p.customer_id AND obs_date = snapshot_date
GROUP BY ALL
